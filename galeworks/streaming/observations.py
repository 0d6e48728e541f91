"""Streaming jobs over hourly observations that may be late, duplicated or missing.

Both jobs store the first load of every hour, even if invalid, so that a later duplicate cannot
replace it. Each micro-batch then recomputes only the affected local days: those containing its
hours or the two hours after each, whose rolling wind mean depends on them.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from galeworks.functions import alias_all
from galeworks.functions.clock import local_day, add_hours
from galeworks.operators.dedupe import merge_with_reducer
from galeworks.plans.columns import HOUR_KEY
from galeworks.plans.gold.features import build_gold_rows, with_rolling_wind_mean
from galeworks.plans.gold.history import first_loads, filter_valid_hours
from galeworks.plans.measures import metric_columns
from galeworks.plans.monitoring.comparison import IS_AFTER_TRAINING
from galeworks.plans.registry.catalog import Catalog, score
from galeworks.runtime import run_concurrently, broadcast_if_small, materialize
from galeworks.sources.stored import (
    MicroBatch,
    StoredTable,
    calendar_partition_spec,
    state_day_hash,
)
from galeworks.streaming.runner import Stream, replay

HISTORY_TABLE = "hourly_history"
LOOKAHEAD_HOURS = 2
IN_DAY_BITMASK = """state = _state AND trunc(local_day, 'month') = _month
    AND bit_get(_days, day(local_day)) = 1"""


def _build_day_bitmasks(days: DataFrame) -> DataFrame:
    """Encode local days as one bitmask per state and month, which is far cheaper to broadcast."""
    by_month = days.groupBy(
        *alias_all(_state="state", _month="trunc(local_day, 'month')")
    )
    return broadcast_if_small(
        by_month.agg(*alias_all(_days="bit_or(shiftleft(1L, day(local_day)))"))
    )


def update_days(
    stream: Stream,
    derive: Callable[[DataFrame], DataFrame],
    arrivals: DataFrame,
    batch: MicroBatch,
) -> None:
    """Merge a micro-batch into the ``loads`` table, then recompute the affected days in ``results``.

    ``derive`` transforms valid hourly rows into result rows with ``state`` and ``local_day`` columns.
    """
    loads = stream.hourly_table("loads")
    partition_spec = calendar_partition_spec(stream.grain, "local_day")
    results = StoredTable(stream.spark, f"{stream.output}/results", partition_spec)
    if results.version().holds(batch):
        return
    affected_day = explode(
        sequence(local_day("date"), local_day(add_hours("date", LOOKAHEAD_HOURS)))
    )
    deduplicated = first_loads(arrivals)
    affected_days, _ = run_concurrently(
        stream.spark,
        lambda: materialize(
            arrivals.select("state", affected_day.alias("local_day")).distinct()
        ),
        lambda: loads.merge(
            deduplicated, merge_with_reducer(first_loads), batch, group=state_day_hash()
        ),
    )

    input_days = affected_days.selectExpr(
        "state", "explode(array(local_day, local_day - 1)) AS local_day"
    )
    in_bitmask = expr(IN_DAY_BITMASK)
    input_hours = (
        filter_valid_hours(loads.read(results.parts_of(input_days)))
        .withColumn("local_day", local_day("date"))
        .join(_build_day_bitmasks(input_days), in_bitmask, "left_semi")
    )
    partitions = results.parts_of(affected_days)
    bitmasks = _build_day_bitmasks(affected_days)
    unchanged = None
    refreshed = derive(input_hours).join(bitmasks, in_bitmask, "left_semi")
    if results.exists():
        unchanged = results.read(partitions).join(bitmasks, in_bitmask, "left_anti")
    results.replace_parts(refreshed, partitions, batch, unchanged)


def wind_means(hours: DataFrame) -> DataFrame:
    """Return each hour's three-hour rolling wind mean and the row count of its window."""
    return with_rolling_wind_mean(hours, count_name="window_rows").select(
        *HOUR_KEY,
        "local_day",
        "wind_speed_100m",
        "window_rows",
        "wind_speed_roll_mean_3h",
    )


def errors_by_day(champions: DataFrame, hours: DataFrame) -> DataFrame:
    """Compute each champion's label coverage and error metrics per local day after its training period."""
    return (
        score(build_gold_rows(hours), champions)
        .filter(IS_AFTER_TRAINING)
        .groupBy("state", local_day("date").alias("local_day"))
        .agg(
            *alias_all(weather_hours="count(*)", valid_hours="count(target_fc)"),
            *metric_columns("bias_mw", "mae_mw", "nmae_pct"),
        )
    )


def start_rolling_wind(stream: Stream) -> StreamingQuery:
    """Start a query that incrementally updates the rolling wind means in the ``results`` table."""
    return stream.start(
        stream.read(HISTORY_TABLE), partial(update_days, stream, wind_means)
    )


def start_daily_errors(stream: Stream, champions: DataFrame) -> StreamingQuery:
    """Start a query that incrementally updates the daily error metrics in the ``results`` table."""
    derive = partial(errors_by_day, champions)
    return stream.start(
        stream.read(HISTORY_TABLE), partial(update_days, stream, derive)
    )


def stream_rolling_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full history as a stream and return the trailing three-hour wind means."""
    stream = replay(spark, data_dir, {HISTORY_TABLE: "row_id"}, start_rolling_wind)
    return stream.table("results").read().drop("local_day")


def stream_daily_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full history as a stream and return each champion's daily errors and label coverage."""
    champions = broadcast_if_small(Catalog(spark, data_dir).scorable_champions())
    start_query = partial(start_daily_errors, champions=champions)
    daily_errors = (
        replay(spark, data_dir, {HISTORY_TABLE: "row_id"}, start_query)
        .table("results")
        .read()
    )
    return daily_errors.withColumn("local_day", col("local_day").cast("string"))
