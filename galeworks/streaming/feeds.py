"""Streaming ingestion of plant readings and weather responses, separately and joined by hour.

The hourly aggregates (counts, sums, minimum response ID) can be merged in any order, so the
result does not depend on batch boundaries or on late data in either feed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from galeworks.operators.asof import StepFunction
from galeworks.operators.dedupe import keep_first, merge_with_reducer
from galeworks.plans.columns import HOUR_KEY, GROUND_TRUTH_COLUMNS, WEATHER_COLUMNS
from galeworks.plans.gold.features import capacity_factor
from galeworks.plans.ingest.checkpoints import read_capacity_steps, with_capacity
from galeworks.plans.ingest.generation import (
    IS_PLACED,
    hour_status,
    select_readings,
    tally_and_sift,
    tally_hours,
)
from galeworks.plans.ingest.weather import rejected_responses, response_instants
from galeworks.runtime import run_concurrently
from galeworks.sources.stored import MicroBatch, state_day_hash
from galeworks.streaming.runner import Stream, replay

READINGS = "plant_readings"
RESPONSES = "weather_responses"
PARTIAL_AGGREGATE_COLUMNS = ("total_records", "missing_records", "sum_mw")


def _with_generation(tallies: DataFrame) -> DataFrame:
    generation_mw = when(hour_status() == "COMPLETE", col("sum_mw"))
    return tallies.withColumn("wind_generation_mw", generation_mw)


def _select_keyed_aggregates(tallies: DataFrame) -> DataFrame:
    return tallies.filter(IS_PLACED).select(*HOUR_KEY, *PARTIAL_AGGREGATE_COLUMNS)


def _merge_partial_aggregates(tallies: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in PARTIAL_AGGREGATE_COLUMNS]
    return _with_generation(tallies.groupBy(*HOUR_KEY).agg(*sum_exprs))


def _keep_first_response(instants: DataFrame) -> DataFrame:
    return keep_first(
        instants, HOUR_KEY, "response_id", response_count=F.sum("response_count")
    )


def _combine_feeds(rows: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Keep the first response's weather and sum the partial aggregates for each state and hour."""
    sum_exprs = {name: F.sum(name) for name in PARTIAL_AGGREGATE_COLUMNS}
    projected_df = rows.select(
        *HOUR_KEY,
        "response_id",
        *WEATHER_COLUMNS,
        *PARTIAL_AGGREGATE_COLUMNS,
        *extra_aggs
    )
    return _with_generation(
        keep_first(projected_df, HOUR_KEY, "response_id", **sum_exprs, **extra_aggs)
    )


def _combine_joined_hours(rows: DataFrame) -> DataFrame:
    combined_df = _combine_feeds(rows, capacidade_mw=F.max("capacidade_mw"))
    return combined_df.withColumn("target_fc", capacity_factor())


def _merge_hours(
    stream: Stream,
    hourly_df: DataFrame,
    reducer: Callable[[DataFrame], DataFrame],
    batch: MicroBatch,
) -> None:
    stream.hourly_table("hours").merge(
        hourly_df, merge_with_reducer(reducer), batch, group=state_day_hash()
    )


def update_generation_hours(
    stream: Stream, readings: DataFrame, batch: MicroBatch
) -> None:
    """Upsert a batch of readings into ``hours``. A late missing value nulls that hour's generation."""
    aggregates_df, rejected_df = tally_and_sift(select_readings(readings))
    hourly_df = _with_generation(_select_keyed_aggregates(aggregates_df))
    run_concurrently(
        stream.spark,
        lambda: _merge_hours(stream, hourly_df, _merge_partial_aggregates, batch),
        lambda: stream.table("quarantine").append(rejected_df, batch),
    )


def update_weather_hours(
    stream: Stream, responses: DataFrame, batch: MicroBatch
) -> None:
    """Upsert a batch of responses into ``hours``, keeping the lowest response ID per state and hour."""
    hourly_df = _keep_first_response(
        response_instants(responses).selectExpr("*", "1L AS response_count")
    )
    run_concurrently(
        stream.spark,
        lambda: _merge_hours(stream, hourly_df, _keep_first_response, batch),
        lambda: stream.table("quarantine").append(rejected_responses(responses), batch),
    )


def update_joined_hours(
    stream: Stream, steps: StepFunction, arrivals: DataFrame, batch: MicroBatch
) -> None:
    """Upsert both feeds into one row per state and hour. A feed's columns are null until it arrives."""
    weather_df = response_instants(arrivals.filter("response_id IS NOT NULL"))
    generation_df = _select_keyed_aggregates(
        tally_hours(select_readings(arrivals.filter("response_id IS NULL")))
    )
    combined_df = _combine_feeds(
        weather_df.unionByName(generation_df, allowMissingColumns=True)
    )
    hourly_df = with_capacity(combined_df, steps).withColumn(
        "target_fc", capacity_factor()
    )
    _merge_hours(stream, hourly_df, _combine_joined_hours, batch)


def start_generation_hours(stream: Stream) -> StreamingQuery:
    """Start a streaming query that upserts incoming plant readings into the ``hours`` table."""
    return stream.start(stream.read(READINGS), partial(update_generation_hours, stream))


def start_weather_hours(stream: Stream) -> StreamingQuery:
    """Start a streaming query that upserts incoming weather responses into the ``hours`` table."""
    return stream.start(stream.read(RESPONSES), partial(update_weather_hours, stream))


def start_truth_join(stream: Stream, steps: StepFunction) -> StreamingQuery:
    """Start one streaming query for both feeds, so the ``hours`` table has a single writer."""
    arrivals = stream.read(RESPONSES).unionByName(
        stream.read(READINGS), allowMissingColumns=True
    )
    return stream.start(arrivals, partial(update_joined_hours, stream, steps))


def stream_generation_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all plant readings and return hourly wind generation with completeness counts."""
    stream = replay(spark, data_dir, {READINGS: "published_at"}, start_generation_hours)
    return stream.table("hours").read().drop("sum_mw")


def stream_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all weather responses and return one deduplicated row per state and hour."""
    stream = replay(spark, data_dir, {RESPONSES: "fetched_at"}, start_weather_hours)
    return (
        stream.table("hours")
        .read()
        .select(*HOUR_KEY, *WEATHER_COLUMNS, "response_id", "response_count")
    )


def stream_truth_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return every hourly weather row with any available ground truth."""
    start_query = partial(start_truth_join, steps=read_capacity_steps(spark, data_dir))
    stream = replay(
        spark,
        data_dir,
        {RESPONSES: "fetched_at", READINGS: "published_at"},
        start_query,
    )
    hourly_df = stream.table("hours").read().filter("response_id IS NOT NULL")
    return hourly_df.select(*HOUR_KEY, "wind_speed_100m", *GROUND_TRUTH_COLUMNS)
