"""Streaming tests for late data, duplicates and crashes between a write and its checkpoint commit."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from galeworks.plans.ingest.checkpoints import build_capacity_steps
from galeworks.plans.scoring.requests import load_scorer
from galeworks.streaming import feeds, observations, scoring
from galeworks.streaming.runner import Stream, replay
from tests.building import (
    HOUR,
    NAN,
    OCTOBER,
    champion,
    checkpoint,
    make_data_folder,
    make_df,
    make_hour,
    item,
    model,
    with_row_numbers,
    make_reading,
    make_request,
    make_response,
    to_sorted_tuples,
    write_rows,
)
from tests.measuring import measure_action

MIDNIGHT = datetime(2026, 10, 1)


@dataclass(frozen=True)
class CrashingStream(Stream):
    """A stream that fails after writing a micro-batch, so Spark reprocesses it on restart."""

    def start(self, df, process_batch):
        def process_batch_then_fail(*args):
            process_batch(*args)
            raise InterruptedError("stopped on purpose")

        return super().start(df, process_batch_then_fail)


@pytest.fixture
def stream(spark, tmp_path):
    return Stream(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")


def deliver(stream, start, stop=False, **tables):
    for table_name, rows in tables.items():
        write_rows(
            Path(stream.inbox, table_name, f"{uuid4()}.parquet"), table_name, rows
        )
    if stop:
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            start(
                CrashingStream(stream.spark, stream.inbox, stream.output)
            ).awaitTermination()
    start(stream).awaitTermination()


def test_readings_are_counted_once_and_late_invalid_reading_nulls_its_hour(stream):
    run_batch = partial(deliver, stream, feeds.start_generation_hours)
    run_batch(
        plant_readings=[
            make_reading(MIDNIGHT, "10"),
            make_reading(MIDNIGHT + HOUR, "10"),
        ]
    )
    run_batch(
        stop=True,
        plant_readings=[
            make_reading(MIDNIGHT, "5"),
            make_reading(MIDNIGHT + HOUR, "n/d"),
        ],
    )
    hours = to_sorted_tuples(
        stream.table("hours").read(), "date", "total_records", "wind_generation_mw"
    )
    assert hours == [(OCTOBER, 2, 15.0), (OCTOBER + HOUR, 2, None)]
    assert stream.table("quarantine").read().count() == 1


def test_replay_writes_each_row_once_without_caching_in_memory(spark, tmp_path):
    rows = [
        make_reading(MIDNIGHT, str(n), published_at=OCTOBER + n * HOUR)
        for n in range(30)
    ]
    data_dir = make_data_folder(tmp_path, plant_readings=rows)
    mock_start = Mock()
    metrics = measure_action(
        spark,
        lambda: replay(spark, data_dir, {"plant_readings": "published_at"}, mock_start),
    )
    assert metrics.memory_bytes == 0
    input_dir = f"{mock_start.call_args.args[0].inbox}/plant_readings"
    batches = [
        to_sorted_tuples(spark.read.parquet(f"{input_dir}/{n}"), "published_at")
        for n in range(3)
    ]
    assert all(batches) and sum(batches, []) == [(row["published_at"],) for row in rows]


def test_keeps_valid_response_with_lowest_id_regardless_of_arrival_order(stream):
    run_batch = partial(deliver, stream, feeds.start_weather_hours)
    run_batch(weather_responses=[make_response(1, OCTOBER, [NAN])])
    run_batch(weather_responses=[make_response(3, OCTOBER, [30.0])])
    run_batch(stop=True, weather_responses=[make_response(2, OCTOBER, [20.0])])
    hours_df = stream.table("hours").read()
    assert to_sorted_tuples(
        hours_df, "wind_speed_100m", "response_id", "response_count"
    ) == [(20.0, 2, 2)]


def test_ground_truth_can_arrive_before_weather_and_be_invalidated_later(spark, stream):
    capacity_steps = build_capacity_steps(
        make_df(spark, "capacity_checkpoints", [checkpoint(1)])
    )
    run_batch = partial(
        deliver, stream, partial(feeds.start_truth_join, steps=capacity_steps)
    )
    early_readings = [make_reading(MIDNIGHT, "10"), make_reading(MIDNIGHT + HOUR, "10")]
    run_batch(plant_readings=early_readings, weather_responses=[])
    run_batch(weather_responses=[make_response(1, OCTOBER, [1.0, 2.0, 3.0])])
    run_batch(
        plant_readings=[
            make_reading(MIDNIGHT + HOUR, ""),
            make_reading(MIDNIGHT + 2 * HOUR, "500"),
        ]
    )
    hours = to_sorted_tuples(
        stream.table("hours").read(), "wind_speed_100m", "target_fc"
    )
    assert hours == [(1.0, 0.1), (2.0, None), (3.0, 1.0)]


def test_late_ground_truth_shuffles_only_same_day_weather(spark, stream):
    capacity_steps = build_capacity_steps(
        make_df(spark, "capacity_checkpoints", [checkpoint(1)])
    )
    monthly_stream = replace(stream, grain="month")
    run_batch = partial(
        deliver, monthly_stream, partial(feeds.start_truth_join, steps=capacity_steps)
    )
    run_batch(
        plant_readings=[], weather_responses=[make_response(1, OCTOBER, [1.0] * 720)]
    )
    metrics = measure_action(
        spark, lambda: run_batch(plant_readings=[make_reading(MIDNIGHT, "10")])
    )
    assert 0 < metrics.shuffled_rows < 200
    assert to_sorted_tuples(stream.table("hours").read(), "target_fc") == [
        (0.1,),
        *[(None,)] * 719,
    ]


def test_late_hour_updates_next_month_rolling_mean_and_duplicates_are_ignored(stream):
    run_batch = partial(deliver, stream, observations.start_rolling_wind)
    initial_rows = [
        make_hour("A", OCTOBER + n * HOUR, speed)
        for n, speed in enumerate([10.0, 20.0, NAN])
    ]
    late_rows = [
        make_hour("A", OCTOBER - HOUR, 60.0),
        *[row | {"wind_speed_100m": 99.0} for row in initial_rows],
    ]
    run_batch(hourly_history=with_row_numbers(initial_rows, "row_id"))
    run_batch(stop=True, hourly_history=with_row_numbers(late_rows[:1], "row_id", 10))
    run_batch(hourly_history=with_row_numbers(late_rows[1:], "row_id", 20))
    rolling_means = to_sorted_tuples(
        stream.table("results").read(), "window_rows", "wind_speed_roll_mean_3h"
    )
    assert rolling_means == [(1, 60.0), (2, 35.0), (3, 30.0)]


def test_late_hours_across_months_shuffle_only_affected_days(spark, stream):
    run_batch = partial(
        deliver, replace(stream, grain="month"), observations.start_rolling_wind
    )
    hours = with_row_numbers(
        [make_hour("A", OCTOBER + n * HOUR) for n in range(10_000)], "row_id"
    )
    run_batch(hourly_history=[row for row in hours if row["row_id"] % 720])
    metrics = measure_action(spark, lambda: run_batch(hourly_history=hours[719::720]))
    assert 0 < metrics.shuffled_rows < len(hours) / 2
    window_counts_df = stream.table("results").read().groupBy("window_rows").count()
    assert to_sorted_tuples(window_counts_df) == [(1, 1), (2, 1), (3, 9998)]


@pytest.fixture(scope="module")
def scorer(spark, tmp_path_factory):
    """Return a scorer whose NORTE champion always predicts 50 MW."""
    data_dir = make_data_folder(
        tmp_path_factory.mktemp("champion"),
        model_versions=[model("NORTE", "1")],
        alias_events=with_row_numbers([champion("NORTE", "1")], "event_id"),
        capacity_checkpoints=[checkpoint(1)],
    )
    return load_scorer(spark, data_dir)


def test_requests_are_written_exactly_once_across_restart(stream, scorer):
    run_batch = partial(deliver, stream, partial(scoring.start_scoring, scorer=scorer))
    noon_item = item("2026-10-01T12:00:00Z")
    night_item = item("2026-10-01T23:00:00Z")
    run_batch(scoring_requests=[make_request(1, [noon_item])])
    run_batch(
        stop=True,
        scoring_requests=[
            make_request(2, [noon_item, night_item]),
            make_request(3, [noon_item], "SUL"),
        ],
    )
    reconciled_df = scoring.reconcile_requests(stream)
    assert to_sorted_tuples(
        reconciled_df, "batch_id", "status", "stored_items", "total_mw"
    ) == [
        (1, "SCORED", 1, 50.0),
        (2, "SCORED", 2, 100.0),
        (3, "NO_MODEL", 0, None),
    ]


def test_daily_errors_count_each_hour_once_across_restart(stream, scorer):
    start_query = partial(observations.start_daily_errors, champions=scorer.champions)
    deliver(
        stream,
        start_query,
        hourly_history=with_row_numbers([make_hour("NORTE", OCTOBER)], "row_id"),
    )
    second_batch = [
        make_hour("NORTE", OCTOBER + n * HOUR, generation=mw)
        for n, mw in enumerate([0, 80, None])
    ]
    deliver(
        stream,
        start_query,
        stop=True,
        hourly_history=with_row_numbers(second_batch, "row_id", 10),
    )
    daily_errors_df = stream.table("results").read()
    assert to_sorted_tuples(
        daily_errors_df, "weather_hours", "valid_hours", "mae_mw", "bias_mw"
    ) == [(3, 2, 20, -10)]
