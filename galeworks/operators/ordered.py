"""Scalable lag, running total, row number and rank operations on ordered series.

A window partitioned only by key would sort each key in a single task. To avoid this, the caller
also passes ``block``, an expression that is non-decreasing in the sort order. Blocks are sorted
in parallel, and their results are then combined using one or two rows per block.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lag,
    lead,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    signum,
    spark_partition_id,
    trunc,
    zeroifnull,
)

from galeworks.functions import ColumnLike, as_column
from galeworks.runtime import disable_broadcast, materialize, create_small_df

BLOCKS_PER_DOUBLING = 32
MIN_EXPONENT = -1075
ID_BLOCK_BITS = 16


def time_block(timestamp: ColumnLike, unit: str = "month") -> Column:
    """Truncate a timestamp or date to its calendar month or year."""
    return trunc(as_column(timestamp).cast("date"), unit)


def id_block(identifier: ColumnLike) -> Column:
    """Bucket integer IDs into blocks of 65,536 consecutive values."""
    return shiftright(as_column(identifier), ID_BLOCK_BITS)


def value_block(value: ColumnLike) -> Column:
    """Assign finite numbers to log-scale buckets about 2% wide, which suit data of any scale."""
    value = as_column(value)
    bucket = floor((log2(F.abs(value)) - MIN_EXPONENT) * BLOCKS_PER_DOUBLING)
    return coalesce(signum(value).cast("bigint") * bucket, lit(0))


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: ColumnLike,
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the previous ``value`` per key. ``order`` must not have ties."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    lagged_df = df.withColumn("_block", block).withColumns(
        {
            name: lag(value).over(block_window),
            "_opens": lag("_block").over(block_window).isNull(),
            "_closes": lead("_block").over(block_window).isNull(),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy(order)
    boundary_df = lagged_df.filter("_opens OR _closes").withColumn(
        name, lag(value).over(key_window)
    )
    combined_df = lagged_df.filter("NOT _opens").unionByName(
        boundary_df.filter("_opens")
    )
    return combined_df.drop("_block", "_opens", "_closes")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **amounts: ColumnLike,
) -> DataFrame:
    """For each keyword ``x``, add the per-key running total ``x`` and grand total ``x_all``.

    The input is read twice, so materialize it first if it is expensive to compute. Keys must
    not be null.
    """
    blocked_df = df.withColumn("_block", block)
    sums = {name: F.sum(as_column(amount)) for name, amount in amounts.items()}
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*[total.alias(name) for name, total in sums.items()])
        .select(
            *keys,
            "_block",
            *[
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
                for name in sums
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_all") for name in sums],
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocked_df.join(disable_broadcast(offsets_df), [*keys, "_block"])
        .withColumns(
            {
                name: col(f"_{name}") + total.over(running_window)
                for name, total in sums.items()
            }
        )
        .drop("_block", *[f"_{name}" for name in sums])
    )


def with_time_row_number(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the 1-based ``position`` in time order and the row count ``position_all``, per key."""
    return with_running_totals(
        df, keys, [time_col], time_block(time_col), position=lit(1)
    )


def _number_across_partitions(df: DataFrame) -> DataFrame:
    """Add a 1-based ``position``, ordered by partition and then by row within each partition.

    This order can change when a task is retried, so the rows are materialized before counting.
    The broadcast offsets table has only one row per partition.
    """
    id_columns = {
        "_partition": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    indexed_df = materialize(df.withColumns(id_columns))
    partition_stats = sorted(
        indexed_df.groupBy("_partition").agg(F.min("position"), F.count("*")).collect()
    )
    starts = accumulate((count for *_, count in partition_stats), initial=1)
    offsets = [
        {"_partition": partition_id, "_shift": start - min_id}
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    offsets_df = create_small_df(
        df.sparkSession, offsets, "_partition int, _shift bigint"
    )
    joined_df = indexed_df.join(broadcast(offsets_df), "_partition")
    return joined_df.withColumn("position", expr("position + _shift")).drop(
        *offsets_df.columns
    )


def with_global_row_number(df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Add a global 1-based row number, ``position``, ordered by any sortable columns.

    Range partitions serve as blocks. Without ``order``, rows are numbered in their existing
    partition order.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return _number_across_partitions(df)


def with_mid_ranks(
    counts_df: DataFrame, keys: Sequence[str], value: str, count_col: str
) -> DataFrame:
    """Add ``mid_rank`` (average rank) to distinct values whose frequencies are in ``count_col``."""
    ranked_df = with_running_totals(
        counts_df, keys, [value], value_block(value), through=count_col
    )
    mid_rank = col("through") - (col(count_col) - 1) / 2
    return ranked_df.withColumn("mid_rank", mid_rank).drop("through", "through_all")
