"""Coverage checks and gap detection for hourly time series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lag, min_by

from galeworks.functions import alias_all
from galeworks.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
    hours_between,
    is_full_hour,
    add_hours,
)
from galeworks.operators.ordered import id_block, time_block, with_lag

HOURS_PER_BITMAP = 64
AggregateSpec = tuple[Callable[[Column], Column], Column]


def build_presence_bitmaps(
    df: DataFrame, keys: Sequence[str], time: str = "date", **extra_aggs: AggregateSpec
) -> DataFrame:
    """Aggregate each key's timestamps into 64-hour bitmaps, combining rows before the shuffle.

    Each bitmap covers the hours from ``first_hour`` (hours since the Unix epoch) that share a
    ``phase``, the offset within the hour. The output also includes ``row_count`` and
    ``duplicate_rows``. Each keyword argument adds an aggregate, given as a function such as
    ``F.sum`` and the column to apply it to.
    """
    hours_df = df.withColumn("_hour", floor(epoch_seconds(time) / SECONDS_PER_HOUR))
    phase = col(time) - from_epoch_seconds(f"_hour * {SECONDS_PER_HOUR}")
    mask = f"bit_or(shiftleft(1L, int(pmod(_hour, {HOURS_PER_BITMAP}))))"
    bitmap_keys = alias_all(
        phase=phase, first_hour=f"_hour - pmod(_hour, {HOURS_PER_BITMAP})"
    )
    return hours_df.groupBy(*keys, *bitmap_keys).agg(
        *alias_all(
            mask=mask,
            row_count="count(*)",
            duplicate_rows=f"count(*) - bit_count({mask})",
        ),
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in extra_aggs.items()
        ],
    )


def grid_coverage(
    df: DataFrame, keys: Sequence[str], time: str = "date", **extra_aggs: AggregateSpec
) -> DataFrame:
    """Summarise each key's coverage of the hourly grid that starts at its first timestamp.

    Returns ``row_count``, ``duplicate_rows``, ``off_grid``, ``start_date``, ``end_date``,
    ``missing_hours``, ``gap_count`` and the ``extra_aggs``, all in one pass. A contiguous run
    starts at every present hour whose previous hour, in the same or preceding bitmap, is missing.
    """
    extra_aggs |= {"start_date": (F.min, col(time)), "end_date": (F.max, col(time))}
    rollup_aggs = [
        *alias_all(row_count="sum(row_count)", duplicate_rows="sum(duplicate_rows)"),
        *[
            agg_func(col(name)).alias(name)
            for name, (agg_func, _) in extra_aggs.items()
        ],
    ]
    bitmap_window = Window.partitionBy(*keys, "phase").orderBy("first_hour")
    carry_to_hour = expr(
        f"if(bit_get(mask, {HOURS_PER_BITMAP - 1}) = 1, first_hour + {HOURS_PER_BITMAP}, NULL)"
    )
    carry = (
        lag(carry_to_hour)
        .over(bitmap_window)
        .eqNullSafe(col("first_hour"))
        .cast("bigint")
    )
    phase_stats_df = (
        build_presence_bitmaps(df, keys, time, **extra_aggs)
        .withColumn("carry", carry)
        .groupBy(*keys, "phase")
        .agg(
            *rollup_aggs,
            *alias_all(
                present="sum(bit_count(mask))",
                runs="sum(bit_count(mask & ~(shiftleft(mask, 1) | carry)))",
            ),
        )
    )
    expected_hours = hours_between("min(start_date)", "max(end_date)") + 1
    ends_in_gap = hours_between("min_by(end_date, start_date)", "max(end_date)") > 0
    return phase_stats_df.groupBy(*keys).agg(
        *rollup_aggs,
        *alias_all(
            off_grid="bool_or(phase != INTERVAL '0' SECOND)",
            missing_hours=expected_hours - min_by("present", "start_date"),
            gap_count=min_by("runs", "start_date") - 1 + ends_in_gap.cast("int"),
        ),
    )


def find_gaps(df: DataFrame, keys: Sequence[str], time: str = "date") -> DataFrame:
    """Return one row per run of missing hours between a key's first and last on-the-hour timestamps."""
    present_df = df.filter(is_full_hour(time)).select(*keys, time).distinct()
    lagged_df = with_lag(present_df, keys, time, time_block(time), time, "previous")
    gap_cols = alias_all(
        gap_start=add_hours("previous", 1),
        gap_end=add_hours(time, -1),
        missing_hours=hours_between("previous", time) - 1,
    )
    return lagged_df.select(*keys, *gap_cols).filter("missing_hours > 0")


def count_out_of_order(
    df: DataFrame, keys: Sequence[str], load_order: str, time: str = "date"
) -> DataFrame:
    """Count ``unordered_rows`` per key: rows timestamped earlier than the previously loaded row."""
    timestamps_df = df.select(*keys, load_order, time)
    lagged_df = with_lag(
        timestamps_df, keys, load_order, id_block(load_order), time, "previous"
    )
    return lagged_df.groupBy(*keys).agg(
        *alias_all(unordered_rows=f"count_if({time} < previous)")
    )
