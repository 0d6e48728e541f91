"""Verified backup and restore of the object store.

A backup folder contains three tables: ``objects`` (the content), ``manifest`` and ``summary``.
The latest marker under ``status`` is INCOMPLETE until the content has been read back and verified
against the manifest. An incomplete backup cannot be restored, but is safe to rerun.

Like the source, a restored store is a table of objects keyed by bucket and key. This preserves
keys exactly, regardless of file system naming rules, and avoids the small files problem.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from galeworks.errors import SnapshotError
from galeworks.functions import alias_all
from galeworks.operators.ordered import with_global_row_number
from galeworks.operators.rules import require_no_violations
from galeworks.plans.lake.objects import (
    OBJECT_KEY,
    SOURCE_SITE,
    diff_objects,
    fingerprints,
    filter_by_site,
)
from galeworks.runtime import (
    run_concurrently,
    materialize,
    new_execution_id,
    new_run_folder,
)
from galeworks.sources.files import FileSystem
from galeworks.sources.landed import read_table
from galeworks.sources.stored import StoredTable, publish

BUCKET_SIZE_AGGREGATES = {"object_count": "count(*)", "total_bytes": "sum(size_bytes)"}


def write_backup_status(spark: SparkSession, backup_dir: str, status: str) -> None:
    """Write a status marker flagging the backup as ``INCOMPLETE`` or ``COMPLETE``."""
    FileSystem(spark, backup_dir).write_json(
        f"{backup_dir}/status/{new_execution_id()}.json", status
    )


def is_complete(spark: SparkSession, backup_dir: str) -> bool:
    """Return whether the folder contains a completed and verified backup."""
    fs = FileSystem(spark, backup_dir)
    latest_marker = fs.last_match(f"{backup_dir}/status/*.json")
    return (
        latest_marker is not None
        and fs.read_json(f"{backup_dir}/status/{latest_marker}") == "COMPLETE"
    )


def _find_duplicate_keys(listing: DataFrame) -> DataFrame:
    return listing.groupBy(*OBJECT_KEY).count().filter("count > 1")


def create_backup(
    spark: SparkSession, read_source: Callable[[], DataFrame], backup_dir: str
) -> DataFrame:
    """Export all objects to a new backup folder and return its manifest.

    ``read_source`` is called again after the copy to verify that the store did not change.
    """
    if is_complete(spark, backup_dir):
        raise SnapshotError(f"{backup_dir} already holds a complete backup.")
    write_backup_status(spark, backup_dir, "INCOMPLETE")
    source = read_source().select(*OBJECT_KEY, "last_modified", "content")
    listing, copied = run_concurrently(
        spark,
        lambda: materialize(fingerprints(source)),
        lambda: publish(source, f"{backup_dir}/objects"),
    )
    copy_mismatches = diff_objects(listing, fingerprints(copied))
    source_changes = diff_objects(listing, fingerprints(read_source()))
    numbered, *_ = run_concurrently(
        spark,
        lambda: with_global_row_number(listing, OBJECT_KEY),
        lambda: require_no_violations(
            _find_duplicate_keys(listing), "The source lists a key more than once."
        ),
        lambda: require_no_violations(
            source_changes, "The source changed during the export."
        ),
        lambda: require_no_violations(
            copy_mismatches, "The written bytes differ from the manifest."
        ),
        lambda: publish(
            listing.groupBy("bucket").agg(*alias_all(**BUCKET_SIZE_AGGREGATES)),
            f"{backup_dir}/summary",
        ),
    )
    entry = format_string("objects/%08d", col("position") - 1).alias("entry")
    entries = numbered.select(
        *OBJECT_KEY, entry, "size_bytes", "sha256", "last_modified"
    )
    manifest = publish(entries, f"{backup_dir}/manifest")
    write_backup_status(spark, backup_dir, "COMPLETE")
    return manifest


def restore(spark: SparkSession, backup_dir: str, destination: str) -> DataFrame:
    """Restore a backup into an empty destination and return per-bucket statistics."""
    if not is_complete(spark, backup_dir):
        raise SnapshotError(f"The backup at {backup_dir} is incomplete.")
    if FileSystem(spark, destination).names(destination):
        raise SnapshotError(f"The destination {destination} is not empty.")
    manifest = StoredTable(spark, f"{backup_dir}/manifest").read()
    objects = StoredTable(spark, f"{backup_dir}/objects").read()
    mismatches = diff_objects(manifest, fingerprints(objects))
    run_concurrently(
        spark,
        lambda: require_no_violations(
            mismatches, "The backup differs from its manifest."
        ),
        lambda: require_no_violations(
            _find_duplicate_keys(objects), "The backup holds a key more than once."
        ),
    )

    objects.write.parquet(destination, mode="append")
    restored = materialize(
        fingerprints(spark.read.schema(objects.schema).parquet(destination))
    )
    require_no_violations(
        diff_objects(manifest, restored),
        "The restored store differs from the manifest.",
    )
    join_keys = [*OBJECT_KEY, "size_bytes", "sha256"]
    aggregates = alias_all(
        **BUCKET_SIZE_AGGREGATES,
        verified_objects="count(entry)",
        lowest_sha256="min(sha256)",
        highest_sha256="max(sha256)",
    )
    return restored.join(manifest, join_keys, "left").groupBy("bucket").agg(*aggregates)


def lake_backup(
    spark: SparkSession, data_dir: str, backup_dir: str | None = None
) -> DataFrame:
    """Back up the source store and return the verified manifest of sizes and hashes."""

    def read_source() -> DataFrame:
        return filter_by_site(read_table(spark, data_dir, "lake_objects"), SOURCE_SITE)

    return create_backup(
        spark, read_source, backup_dir or new_run_folder(spark, "backup")
    )


def lake_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a restore drill: back up the source store, restore it and verify every object."""
    folder = new_run_folder(spark, "restore")
    lake_backup(spark, data_dir, f"{folder}/backup")
    return restore(spark, f"{folder}/backup", f"{folder}/store")
