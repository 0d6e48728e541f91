"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, exists, expr, floor, when

from galeworks.functions.statistics import interpolate
from galeworks.operators.ordered import value_block
from galeworks.runtime import broadcast_if_small


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one quantile column per named probability for each key.

    The quantile for probability ``p`` is interpolated at position ``p * (n - 1)``.

    Spark's ``percentile`` holds all of a group's values in one task. To avoid this, a first pass
    counts values in narrow buckets to find the few that contain the target positions. A second
    pass sorts the distinct values of only those buckets. Values must be finite or null.
    """
    values_df = df.filter(col(value_col).isNotNull()).withColumn(
        "_band", value_block(value_col)
    )
    positions = {name: (col("total") - 1) * p for name, p in probabilities.items()}
    target_positions = array(
        *[round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil)]
    )

    def contains_position(position: Column) -> Column:
        return position.between(col("before"), expr("before + count - 1"))

    key_window = Window.partitionBy(*keys)
    buckets_df = (
        values_df.groupBy(*keys, "_band")
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(key_window.orderBy("_band"))
                - col("count"),
                "total": F.sum("count").over(key_window),
            }
        )
        .filter(exists(target_positions, contains_position))
        .drop("count")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    candidates_df = (
        values_df.join(broadcast_if_small(buckets_df), [*keys, "_band"])
        .groupBy(*keys, "_band", "before", "total", value_col)
        .count()
        .withColumn(
            "before", expr("before - count") + F.sum("count").over(bucket_window)
        )
    )

    def value_at(position: Column) -> Column:
        return F.max(when(contains_position(position), col(value_col)))

    quantiles = [
        interpolate(value_at(floor(pos)), value_at(ceil(pos)), F.max(pos)).alias(name)
        for name, pos in positions.items()
    ]
    return candidates_df.groupBy(*keys).agg(*quantiles)
