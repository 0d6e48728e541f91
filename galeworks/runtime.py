"""Cluster utilities: shared storage, checkpointing, join hints and concurrent actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeworks.errors import SnapshotError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_ROW_LIMIT = 500_000
# Row limit for tables of only 64-bit hashes; uses about as much memory as the limit above.
BROADCAST_HASH_LIMIT = 4_000_000
MAX_CONCURRENT_ACTIONS = 5


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise SnapshotError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="galeworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_execution_id() -> str:
    """Generate a unique ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique default output path for a job run."""
    return f"{get_shared_folder(spark)}/galeworks/{job_name}-{new_execution_id()}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Materialize the narrow side of a join and broadcast it if it is within ``row_limit``.

    Above the limit the join shuffles, and adaptive query execution (AQE) handles skewed keys.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= row_limit
        else disable_broadcast(materialized_df)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join on a side that grows with the data, so neither side is broadcast.

    Spark estimates sizes from compressed files and underestimates the rows expanded from them.
    """
    return df.hint("merge")


def repartition_for_compute(
    df: DataFrame, partition_cols: Sequence[Column | str], tasks_per_core: int = 1
) -> DataFrame:
    """Repartition for work that is compute-intensive relative to its input size.

    An explicit partition count prevents AQE from coalescing the rows into a few tasks.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        tasks_per_core * spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *partition_cols)


def estimate_cache_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the executors' total storage memory, in bytes.

    Spark includes the driver without identifying it, so the largest of several entries is dropped.
    """
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toVector()
    )
    *others, largest = sorted(
        memory_statuses.apply(i)._1() for i in range(memory_statuses.size())
    )
    return sum(others) or largest


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows via Arrow, so downstream jobs need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so workers don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
