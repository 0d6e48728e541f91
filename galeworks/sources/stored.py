"""Versioned tables with restart-safe overwrite, append and merge.

Every write goes to a new directory under ``data/``. It is committed by a numbered JSON manifest
under ``_versions/`` that lists the table's current directories. A job that fails mid-write
therefore leaves the previous version intact, and a merge can read the rows it is replacing.
Old data directories remain until the lake's retention policy removes them; manifests must be
kept. A table supports only one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, substring, xxhash64
from pyspark.sql.types import StructType

from galeworks.errors import SnapshotError
from galeworks.functions import ColumnLike, as_column
from galeworks.functions.clock import Period, local_day
from galeworks.runtime import BROADCAST_HASH_LIMIT, disable_broadcast, materialize
from galeworks.sources.files import FileSystem

SMALL_PARTITION_COUNT = 12
MAX_FOLDERS_PER_PARTITION = 4
LABEL_LENGTHS = {"month": len("yyyy-MM"), "day": len("yyyy-MM-dd")}


class PartitionSpec(NamedTuple):
    """A partition column name and its low-cardinality string expression, such as the day."""

    name: str
    label: Column


def calendar_partition_spec(grain: str, date_col: ColumnLike) -> PartitionSpec:
    """Return a spec that partitions by the ``"day"`` or ``"month"`` of a date column."""
    if grain not in LABEL_LENGTHS:
        raise ValueError(
            f"Unknown grain {grain!r}; choose from {', '.join(LABEL_LENGTHS)}."
        )
    return PartitionSpec(
        grain, substring(as_column(date_col).cast("string"), 1, LABEL_LENGTHS[grain])
    )


def state_day_hash() -> Column:
    """Hash a row's state and UTC day, so rows with the same state and hour get the same value."""
    return xxhash64("state", col("date").cast("date"))


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch. Batch numbers increase, so replays can be detected."""

    stream: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one committed table version."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether the batch has already been committed."""
        return (
            batch is not None
            and self.last_batches.get(batch.stream, -1) >= batch.number
        )


class StoredTable:
    """A versioned table at ``path``.

    With ``partition_spec``, rows are stored in directories by partition value, and a merge reads
    and rewrites only the partitions affected by the incoming rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_spec: PartitionSpec | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._part_by = partition_spec
        self._format = file_format
        self._files = FileSystem(spark, path)

    def version(self) -> TableVersion:
        """Return the latest version, or version 0 if nothing has been committed."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_path(number))

        # Version numbers are contiguous, so binary search finds the latest without a directory listing.
        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            TableVersion(**self._files.read_json(self._version_path(latest)))
            if latest
            else TableVersion()
        )

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, or only the partitions in ``parts``. Later writes aren't visible."""
        version = self.version()
        if not version.number:
            raise SnapshotError(f"No table has been published at {self.path}.")
        return self._scan(version.schema, version.folders, parts)

    def read_around(self, period: Period) -> DataFrame:
        """Read a superset of a period's rows, pruning partitions if the table is date-partitioned."""
        version = self.version()
        first_day, last_day = (str(day) for day in period.local_days)
        folders = {
            folder: partition
            for folder, partition in version.folders.items()
            if not any(f"/{grain}=" in folder for grain in LABEL_LENGTHS)
            or first_day[: len(partition)] <= partition <= last_day
        }
        return self._scan(version.schema, folders)

    def parts_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values in ``df``, or ``None`` (all) if unpartitioned."""
        if self._part_by is None:
            return None
        return [row[0] for row in df.select(self._part_by.label).distinct().collect()]

    def publish(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written rows.

        ``validate`` runs on the written rows before the commit; if it raises, the table is
        unchanged. If the rows span only a few partitions, pass them as ``parts`` to avoid a shuffle.
        """
        previous = self.version()
        folders = self._write(df, parts)
        written_df = self._scan(df.schema.jsonValue(), folders)
        if validate:
            validate(written_df)
        self._commit(previous, df, folders)
        return written_df

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows without reading existing data. Replayed or empty batches are skipped.

        The output is moved into a log directory that the manifest references with a single glob,
        so the manifest does not grow with the number of batches.
        """
        previous = self.version()
        if previous.holds(batch) or (batch and previous.number and df.isEmpty()):
            return
        log_dirs = (
            folder.removesuffix("/*")
            for folder in previous.folders
            if folder.endswith("/*")
        )
        log_dir = next(log_dirs, f"data/{uuid.uuid4().hex}")
        batch_name = f"{batch.stream}-{batch.number}" if batch else uuid.uuid4().hex
        if not self._files.exists(target_path := f"{self.path}/{log_dir}/{batch_name}"):
            staging_path = f"{self.path}/data/{uuid.uuid4().hex}"
            df.write.save(staging_path, self._format)
            self._files.rename(staging_path, target_path)
        self._commit(previous, df, previous.folders | {f"{log_dir}/*": ""}, batch)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: MicroBatch | None = None,
        parts: Collection[str] | None = None,
        group: Column | None = None,
    ) -> None:
        """Upsert by overwriting the affected partitions with ``merge_fn(existing_df, updates_df)``.

        The initial load is written as is. Replayed batches are skipped, which makes additive
        merges idempotent. If ``parts`` is omitted, the partitions are derived from ``updates_df``.

        For a partitioned table, ``group`` can be a hash shared by all rows with the same key, such
        as ``state_day_hash``. Only groups present on both sides are then shuffled and merged, so
        ``merge_fn`` must leave unmatched rows unchanged.
        """
        previous = self.version()
        if previous.holds(batch):
            return
        if not previous.number:
            self._commit(previous, updates_df, self._write(updates_df, parts), batch)
            return
        updates_df = materialize(updates_df)
        if group is not None and self._part_by:
            self._merge_groups(previous, updates_df, merge_fn, batch, group)
            return
        parts = parts or self.parts_of(updates_df)
        existing_df = self._scan(previous.schema, previous.folders, parts)
        self.replace_parts(merge_fn(existing_df, updates_df), parts, batch)

    def _merge_groups(
        self,
        previous: TableVersion,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: MicroBatch | None,
        group: Column,
    ) -> None:
        """Merge matching groups. Partitions with no match are appended to, up to the folder limit."""
        key_cols = self._part_by.label.alias("_part"), group.alias("_group")
        update_keys_df = materialize(updates_df.select(*key_cols).distinct())
        parts = {
            partition
            for (partition,) in update_keys_df.select("_part").distinct().collect()
        }
        existing_df = self._scan(previous.schema, previous.folders, parts)
        existing_keys_df = existing_df.select(*key_cols).distinct()
        matched_keys_df = materialize(
            existing_keys_df.join(
                disable_broadcast(update_keys_df), existing_keys_df.columns
            )
        )
        match_counts = dict(matched_keys_df.groupBy("_part").count().collect())
        if sum(match_counts.values()) > BROADCAST_HASH_LIMIT:
            self.replace_parts(merge_fn(existing_df, updates_df), parts, batch)
            return

        def join_matched_groups(df: DataFrame, how: str) -> DataFrame:
            return df.join(
                broadcast(matched_keys_df.select("_group")), group == col("_group"), how
            )

        folder_counts = Counter(previous.folders.values())
        append_parts = {
            partition
            for partition in parts - set(match_counts)
            if folder_counts[partition] < MAX_FOLDERS_PER_PARTITION
        }
        existing_df = self._scan(
            previous.schema, previous.folders, parts - append_parts
        )
        merged_df = merge_fn(
            join_matched_groups(existing_df, "left_semi"),
            join_matched_groups(updates_df, "left_semi"),
        )
        upserts_df = merged_df.unionByName(join_matched_groups(updates_df, "left_anti"))
        self.replace_parts(
            upserts_df,
            parts - append_parts,
            batch,
            join_matched_groups(existing_df, "left_anti"),
            append_parts,
        )

    def replace_parts(
        self,
        df: DataFrame,
        parts: Collection[str] | None,
        batch: MicroBatch | None = None,
        unchanged_df: DataFrame | None = None,
        append_parts: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions in ``parts`` with ``df``, leaving other partitions untouched.

        ``unchanged_df`` holds rows from those partitions to write back without a shuffle. ``df``
        may also contain rows for ``append_parts``, which keep their existing data.
        """
        previous = self.version()
        if self._part_by and not all(
            f"/{self._part_by.name}=" in folder for folder in previous.folders
        ):
            raise SnapshotError(
                f"The table at {self.path} isn't divided by {self._part_by.name}."
            )
        retained_folders = {
            folder: partition
            for folder, partition in previous.folders.items()
            if parts is not None and partition not in parts
        }
        output_parts = None if parts is None else [*parts, *append_parts]
        self._commit(
            previous,
            df,
            retained_folders | self._write(df, output_parts, unchanged_df),
            batch,
        )

    def _write(
        self,
        df: DataFrame,
        parts: Collection[str] | None,
        unchanged_df: DataFrame | None = None,
    ) -> dict[str, str]:
        """Write to a new directory and return a mapping of output folders to partition values.

        If ``parts`` lists only a few partitions, rows are written without a shuffle. Otherwise range
        partitioning spreads a large partition over many tasks and keeps a small one in one file.
        """
        folder = f"data/{uuid.uuid4().hex}"
        target_path = f"{self.path}/{folder}"
        if self._part_by is None:
            output_df = df if unchanged_df is None else df.unionByName(unchanged_df)
            output_df.write.save(target_path, self._format)
            return {folder: ""}
        partition_col, partition_expr = self._part_by
        partitioned_df = df.withColumn(partition_col, partition_expr)
        if parts is None or len(parts) > SMALL_PARTITION_COUNT:
            partitioned_df = partitioned_df.repartitionByRange(
                partition_col, *df.columns
            )
        if unchanged_df is not None:
            partitioned_df = partitioned_df.unionByName(
                unchanged_df.withColumn(partition_col, partition_expr)
            )
        partitioned_df.write.save(target_path, self._format, partitionBy=partition_col)
        partition_dirs = [
            name
            for name in self._files.names(target_path)
            if name.startswith(f"{partition_col}=")
        ]
        return {
            f"{folder}/{name}": name.removeprefix(f"{partition_col}=")
            for name in partition_dirs
        }

    def _scan(
        self,
        schema: dict[str, Any],
        folders: dict[str, str],
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for folder, partition in folders.items()
            if parts is None or partition in parts
        ]
        return self.spark.read.load(paths, self._format, StructType.fromJson(schema))

    def _commit(
        self,
        previous: TableVersion,
        df: DataFrame,
        folders: dict[str, str],
        batch: MicroBatch | None = None,
    ) -> None:
        last_batches = previous.last_batches | (
            {batch.stream: batch.number} if batch else {}
        )
        version = TableVersion(
            previous.number + 1, df.schema.jsonValue(), folders, last_batches
        )
        self._files.write_json(self._version_path(version.number), asdict(version))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned Parquet table at ``path`` and return the written rows."""
    return StoredTable(df.sparkSession, path).publish(df)


def hourly_table(spark: SparkSession, path: str, grain: str) -> StoredTable:
    """Return an hourly table partitioned by local day or month, to limit what a merge rewrites.

    Daily partitions suit small, frequent batches; monthly partitions suit batches spanning years.
    """
    return StoredTable(spark, path, calendar_partition_spec(grain, local_day("date")))
