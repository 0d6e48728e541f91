"""Rolling means over a trailing time window, with no lookahead."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count

from galeworks.functions.clock import epoch_seconds

BLOCK_DURATION = timedelta(days=32)


def with_trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    duration: timedelta,
    output_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the per-key mean over ``(t - duration, t]`` for a row at time ``t``.

    The window is time-based rather than row-based, so it neither stretches across gaps nor looks
    ahead. Each key is processed in blocks of about a month. Rows near the end of a block are
    replicated into the next one, and the copies are dropped after the mean is computed.
    """
    lookback_seconds = int(duration.total_seconds()) - 1
    block_seconds = int(max(BLOCK_DURATION, duration).total_seconds())
    block_sql = f"floor(_second / {block_seconds})"
    replicated_df = df.withColumn("_second", epoch_seconds(time_col)).selectExpr(
        "*",
        f"explode(sequence({block_sql}, floor((_second + {lookback_seconds}) / {block_seconds}))) AS _block",
    )
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_second")
        .rangeBetween(-lookback_seconds, 0)
    )
    aggregates = {output_col: avg(value_col).over(trailing_window)}
    if count_col:
        aggregates[count_col] = count(value_col).over(trailing_window).cast("int")
    return (
        replicated_df.withColumns(aggregates)
        .filter(f"_block = {block_sql}")
        .drop("_second", "_block")
    )
