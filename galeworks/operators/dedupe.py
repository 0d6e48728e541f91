"""Deterministic deduplication and merge strategies.

Deduplication uses aggregations rather than window functions: duplicates are combined before the
shuffle, so even a heavily duplicated key shuffles only one row per input partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from galeworks.runtime import disable_broadcast

MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def keep_first(
    df: DataFrame, keys: Sequence[str], order: str, **extra_aggs: Column
) -> DataFrame:
    """Keep each key's row with the lowest ``order``, which must be unique within the key.

    ``extra_aggs`` adds named aggregates computed over all of the key's rows.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, order, *extra_aggs)
    ]
    return df.groupBy(*keys).agg(
        F.min(order).alias(order),
        *[expr(f"min_by(`{name}`, `{order}`) AS `{name}`") for name in value_cols],
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def keep_greatest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep each key's row that sorts last by the ``order`` columns. Nulls sort first."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_df = df.groupBy(*keys).agg(F.max(struct(*order, *value_cols)).alias("winner"))
    return max_df.select(
        *[name if name in keys else f"winner.{name}" for name in df.columns]
    )


def insert_missing(keys: Sequence[str]) -> MergeStrategy:
    """Return an insert-only strategy: keep existing rows and add incoming rows with new keys."""

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(
            incoming_df.join(disable_broadcast(existing_df), list(keys), "left_anti")
        )

    return merge


def overwrite_matching(keys: Sequence[str]) -> MergeStrategy:
    """Return an upsert strategy: incoming rows replace existing rows with the same key."""
    return lambda existing_df, incoming_df: insert_missing(keys)(
        incoming_df, existing_df
    )


def merge_with_reducer(reducer: Callable[[DataFrame], DataFrame]) -> MergeStrategy:
    """Return a strategy that applies ``reducer`` to the union of existing and incoming rows."""
    return lambda existing_df, incoming_df: reducer(
        existing_df.unionByName(incoming_df)
    )
