"""Salted aggregations and joins for skewed keys.

Each key's rows are distributed across as many salt values as there are shuffle partitions. Only
the (key, salt) pairs present in the data are generated, so a rare key costs one row and a hot key
costs one row per partition. Both functions scan ``df`` twice, so pass a DataFrame that is
materialized or cheap to recompute.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

SALT_COLUMN = "_salt"


def _add_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SALT_COLUMN, pmod(F.hash(salt_by), lit(num_salts)))


def with_key_aggregates(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
    having: Column | None = None,
) -> DataFrame:
    """Add per-key aggregates to each row, dropping keys whose aggregates do not satisfy ``having``.

    ``aggregations`` maps each output column name to an aggregate function (``sum``, ``min`` or
    ``max``) and its input column.
    """
    salted = _add_salt(df, salt_by)
    partial_aggs = salted.groupBy(key, SALT_COLUMN).agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(Window.partitionBy(key))
            for name, (agg_func, _) in aggregations.items()
        }
    )
    filtered_aggs = final_aggs if having is None else final_aggs.filter(having)
    return salted.join(filtered_aggs, [key, SALT_COLUMN]).drop(SALT_COLUMN)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``key``, salting the join key to spread hot keys across tasks."""
    salted = _add_salt(df, salt_by)
    replicated_lookup = salted.select(key, SALT_COLUMN).distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, SALT_COLUMN], how).drop(SALT_COLUMN)
