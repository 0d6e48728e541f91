"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, isnull, least, sequence

from galeworks.runtime import broadcast_if_small


def _month_number(time_expr: str) -> Column:
    return expr(f"year({time_expr}) * 12 + month({time_expr})")


class StepFunction:
    """Per-key values, each valid over the half-open interval ``[start, end)``.

    A key's intervals must not overlap; a null ``end`` marks an open-ended interval. Each interval
    is exploded into the months it covers, which makes the as-of join an equi-join on key and
    month: a row is compared only with intervals in its month, and a hot key is spread across
    months. An open-ended interval is indexed only by its first month, which all later rows use
    as their join key.
    """

    def __init__(
        self, steps: DataFrame, keys: Sequence[str], start_col: str, end_col: str
    ) -> None:
        self._keys = list(keys)
        self._start = start_col
        self._end = end_col
        months = sequence(
            _month_number(start_col), _month_number(f"coalesce({end_col}, {start_col})")
        )
        key_aliases = {key: f"_{key}" for key in keys}
        exploded_df = steps.withColumn("_month", explode(months)).withColumnsRenamed(
            key_aliases
        )
        self.listed = broadcast_if_small(exploded_df)

    def join(self, df: DataFrame, time_col: str) -> DataFrame:
        """Left join each row to the interval valid at its timestamp; unmatched rows get nulls."""
        open_intervals_df = self.listed.filter(isnull(self._end)).selectExpr(
            *[f"_{key} AS {key}" for key in self._keys], "_month AS _open_month"
        )
        keyed_df = df.join(open_intervals_df, self._keys, "left").select(
            *df.columns, least(_month_number(time_col), "_open_month").alias("_address")
        )
        conditions = [
            *[expr(f"{key} = _{key}") for key in self._keys],
            expr("_address = _month"),
            expr(
                f"{time_col} >= {self._start} AND ({self._end} IS NULL OR {time_col} < {self._end})"
            ),
        ]
        joined_df = keyed_df.join(self.listed, conditions, "left")
        return joined_df.drop("_address", "_month", *[f"_{key}" for key in self._keys])
