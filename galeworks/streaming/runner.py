"""Helpers to start a streaming job and replay landed tables through it."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from galeworks.runtime import run_concurrently, new_run_folder
from galeworks.sources.deliveries import NUM_DELIVERIES, split_into_deliveries
from galeworks.sources.files import FileSystem
from galeworks.sources.landed import read_table, stream_table
from galeworks.sources.stored import MicroBatch, StoredTable, hourly_table

ROWS_PER_LANDED_FILE = 500_000


@dataclass(frozen=True)
class Stream:
    """Input path, output path and trigger settings of a streaming job.

    Input files land under ``inbox/<table>``. If ``every`` is set to a trigger interval such as
    ``"5 minutes"``, the job runs continuously; otherwise it processes the available files and
    stops. ``grain`` is the time granularity of the partitions that the job rewrites.
    """

    spark: SparkSession
    inbox: str
    output: str
    every: str | None = None
    grain: str = "day"

    def read(self, table: str) -> DataFrame:
        """Read a landed table as a stream, using its declared schema."""
        return stream_table(self.spark, self.inbox, table)

    def table(self, name: str) -> StoredTable:
        """Return the named output table, for reads and appends."""
        return StoredTable(self.spark, f"{self.output}/{name}")

    def hourly_table(self, name: str) -> StoredTable:
        """Return the named hourly output table, for merges."""
        return hourly_table(self.spark, f"{self.output}/{name}", self.grain)

    def start(
        self, df: DataFrame, process_batch: Callable[[DataFrame, MicroBatch], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` for each micro-batch, resuming from the checkpoint under ``output``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    batch_df, MicroBatch("inbox", batch_id)
                )
            )
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .start()
        )


def replay(
    spark: SparkSession,
    data_dir: str,
    arrival_columns: Mapping[str, str],
    start_query: Callable[[Stream], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> Stream:
    """Replay landed tables through a job in a new folder, each ordered by its ``arrival_columns`` entry.

    The job is started once per delivery, as it would be by a scheduler, so every run after the
    first resumes from the checkpoint. Replayed deliveries span years, hence the monthly grain.
    Each delivery is written with a separate scan, because a partitioned write sorts a task's rows.
    """
    run_dir = new_run_folder(spark, "replay")
    stream = Stream(spark, f"{run_dir}/inbox", f"{run_dir}/output", grain="month")
    fs = FileSystem(spark, run_dir)

    def stage_deliveries(table: str) -> None:
        df = read_table(spark, data_dir, table)
        for delivery_id, delivery_df in enumerate(
            split_into_deliveries(df, arrival_columns[table], num_deliveries)
        ):
            if not (delivery_id and delivery_df.isEmpty()):
                writer = delivery_df.write.option(
                    "maxRecordsPerFile", ROWS_PER_LANDED_FILE
                )
                writer.parquet(f"{run_dir}/staged/{table}/delivery={delivery_id}")

    run_concurrently(
        spark, *[partial(stage_deliveries, table) for table in arrival_columns]
    )
    for delivery_id in range(num_deliveries):
        for table in arrival_columns:
            staged_path = f"{run_dir}/staged/{table}/delivery={delivery_id}"
            if fs.exists(staged_path):
                fs.rename(staged_path, f"{stream.inbox}/{table}/{delivery_id}")
        start_query(stream).awaitTermination()
    return stream
