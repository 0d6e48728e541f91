"""Tests for reports on small synthetic datasets, with hand-calculated expected values."""

import json
import math
from datetime import datetime

import pytest

from galeworks.plans.exploration import profiles, relations
from galeworks.plans.gold import audit
from galeworks.plans.ingest import capacity_events
from galeworks.plans.registry import evaluation, runs
from tests.building import (
    AUGUST,
    HOUR,
    NAN,
    OCTOBER,
    SEPTEMBER,
    champion,
    checkpoint,
    make_data_folder,
    make_hour,
    model,
    with_row_numbers,
    to_sorted_tuples,
)

DAY = 24 * HOUR
IS_WIND_SPEED_FEATURE = "feature = 'wind_speed_100m'"


def assert_rows_approx_equal(df, columns, expected):
    actual = to_sorted_tuples(df, *columns.split())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_values = (
            pytest.approx(x, rel=1e-5, abs=1e-9) if isinstance(x, float) else x
            for x in expected_row
        )
        assert actual_row == tuple(approx_values)


def record(run_id, name, value, logged_at=AUGUST):
    kind, column = (
        ("tag", "value_text") if isinstance(value, str) else ("metric", "value_num")
    )
    return {
        "run_id": run_id,
        "kind": kind,
        "name": name,
        column: value,
        "logged_at": logged_at,
    }


@pytest.fixture(scope="module")
def monitored(spark, tmp_path_factory):
    """State A's champion predicts MW equal to the wind speed. B has no champion or August data."""
    history = [
        make_hour("A", AUGUST, 10.0, 12.0, wind_direction_100m=350.0),
        make_hour("A", AUGUST + HOUR, 20.0, 16.0, wind_direction_100m=30.0),
        make_hour("A", AUGUST + DAY, 30.0, 25.0, wind_direction_100m=350.0),
        make_hour("A", AUGUST + 2 * DAY, 40.0, 50.0, wind_direction_100m=30.0),
        make_hour("A", SEPTEMBER, 30.0, 36.0, wind_direction_100m=0.0),
        make_hour("A", SEPTEMBER + 23 * HOUR, 40.0, 38.0, wind_direction_100m=180.0),
        make_hour("A", SEPTEMBER + DAY, 50.0, None),
        make_hour("A", SEPTEMBER + DAY + HOUR, 60.0, -1.0),
        make_hour("A", SEPTEMBER + DAY, 50.0, 99.0),
        make_hour("A", SEPTEMBER + DAY, 50.0, 40.0),
        make_hour("A", SEPTEMBER, 30.0, 0.0),
        make_hour("B", SEPTEMBER),
    ]
    hourly = {
        "time": ["2026-09-01T00:00", "2026-09-01T23:00", "2026-09-02T00:00"],
        "wind_speed_100m": [33.0, 30.0, 81.0],
        "wind_direction_100m": [358.0, 170.0, 90.0],
        "temperature_2m": [24.9, 27.9, 24.9],
    }
    return make_data_folder(
        tmp_path_factory.mktemp("worked"),
        hourly_history=with_row_numbers(history, "row_id"),
        model_versions=[
            model("A", "1", 0.0, {"wind_speed_100m": 0.01}, training_end=AUGUST),
            model(
                "A",
                "2",
                0.5,
                {"wind_speed_roll_mean_3h": -0.01, "temperature_2m": 0.01},
            ),
            model("A", "3", terms={"retired": 1.0}),
        ],
        alias_events=with_row_numbers([champion("A", "1")], "event_id"),
        run_records=with_row_numbers([record("A-1", "oot_nmae_pct", 3.0)], "record_id"),
        capacity_checkpoints=[checkpoint(1, "A")],
        forecast_responses=[
            dict(forecast_id=1, state="A", issued_at=AUGUST, hourly=hourly)
        ],
    )


def test_behaviour_checks_fail_decreasing_model_and_skip_unscorable_model(
    spark, monitored
):
    expected = [
        ("1", 0.0, 0.05, 0.15, True, True, True, True),
        ("2", 0.8, 0.7, 0.6, False, False, True, False),
    ]
    columns = "version calm_fc weak_fc strong_fc calm_ok monotone_ok year_ok passed"
    assert_rows_approx_equal(
        evaluation.model_behaviour_checks(spark, monitored), columns, expected
    )


def test_attribution_includes_only_features_used_by_champion(spark, monitored):
    expected = [
        (10.0, -0.15, 0.25),
        (20.0, -0.05, 0.25),
        (30.0, 0.05, 0.25),
        (40.0, 0.15, 0.25),
    ]
    attribution_df = evaluation.champion_attribution(spark, monitored)
    assert_rows_approx_equal(
        attribution_df, "feature_value contribution base_fc", expected
    )


@pytest.fixture(scope="module")
def explored(spark, tmp_path_factory):
    """History with ground truth for five hours in Q3 and one hour, at local midnight, in Q4."""
    july = datetime(2026, 7, 31, 22)
    history = [
        make_hour("A", july, 10.0, 0.0),
        make_hour("A", july + HOUR, 20.0, 20.0),
        make_hour("A", july + 2 * HOUR, 30.0, 10.0),
        make_hour("A", july + 5 * HOUR, 30.0, None),
        make_hour("A", july + 5.5 * HOUR),
        make_hour("A", july + DAY, 30.0, 20.0),
        make_hour("A", SEPTEMBER, 30.0, 100.0),
        make_hour("A", SEPTEMBER, 30.0, 1.0),
        make_hour("A", OCTOBER + HOUR, NAN),
        make_hour("A", OCTOBER, 30.0, 30.0),
    ]
    data_dir = tmp_path_factory.mktemp("explored")
    return make_data_folder(
        data_dir, hourly_history=with_row_numbers(history, "row_id")
    )


def test_generation_rank_breaks_ties_by_hour_of_day(spark, explored):
    expected = [(0, 1, 30.0, 10.0, 3), (3, 2, 30.0, 65.0, 1), (22, 2, 20.0, 10.0, 4)]
    columns = "utc_hour row_count mean_wind_speed mean_generation_mw generation_rank"
    assert_rows_approx_equal(
        profiles.hour_profile(spark, explored),
        columns,
        [*expected, (23, 1, 20.0, 20.0, 2)],
    )


def test_single_row_quarter_has_mean_but_null_stddev(spark, explored):
    columns = "utc_year mean_q1 mean_q3 mean_q4 std_q1 std_q3 std_q4"
    expected = [(2026, None, 30.0, 30.0, None, 40.0, None)]
    assert_rows_approx_equal(profiles.quarter_pivot(spark, explored), columns, expected)


def test_monthly_curve_groups_by_utc_month(spark, explored):
    expected = [
        (7, 2, 10.0, False),
        (8, 2, 15.0, True),
        (9, 1, 100.0, True),
        (10, 1, 30.0, True),
    ]
    columns = "utc_month row_count mean_generation_mw windy_season"
    assert_rows_approx_equal(profiles.monthly_curve(spark, explored), columns, expected)


def test_boxplot_whiskers_exclude_outliers(spark, explored):
    expected = [
        ("2026-Q3", 10.0, 20.0, 20.0, 0.0, 20.0, 1),
        ("2026-Q4", *[30.0] * 5, 0),
    ]
    columns = "year_quarter p25 p50 p75 whisker_low whisker_high outlier_count"
    assert_rows_approx_equal(
        profiles.quarter_boxplots(spark, explored), columns, expected
    )


def test_density_estimate_requires_two_distinct_wind_speeds(spark, explored):
    density_df = profiles.season_wind_density(spark, explored).filter(
        "point_no IN (0, 99)"
    )
    expected = [
        ("other", 6.155722, endpoint, 0.00443093) for endpoint in (-2.311444, 32.311444)
    ]
    assert_rows_approx_equal(
        density_df, "season bandwidth wind_speed density", expected
    )


def test_rank_correlation_uses_average_rank_for_ties(spark, explored):
    expected = [(6, 700 / math.sqrt(350 * 6400), 8.75 / math.sqrt(12.5 * 17))]
    assert_rows_approx_equal(
        relations.rank_correlation(spark, explored),
        "row_count pearson spearman",
        expected,
    )


def test_gap_detection_ignores_off_grid_timestamps_duplicates_and_invalid_values(
    spark, explored
):
    expected = [
        (AUGUST - 2 * HOUR, AUGUST - HOUR, 2),
        (AUGUST + HOUR, AUGUST + 18 * HOUR, 18),
        (AUGUST + 20 * HOUR, SEPTEMBER - HOUR, 724),
        (SEPTEMBER + HOUR, OCTOBER - HOUR, 719),
    ]
    assert_rows_approx_equal(
        audit.gap_islands(spark, explored), "gap_start gap_end missing_hours", expected
    )


def test_window_status_reports_first_failed_check_per_local_month(spark, explored):
    expected = [
        ("2026-07", 3, 0, "PARTIAL_WINDOW"),
        ("2026-08", 3, 18, "OFF_GRID"),
        ("2026-09", 2, 0, "DUPLICATE_HOURS"),
        ("2026-10", 2, 0, "UNORDERED"),
    ]
    columns = "local_month row_count missing_hours window_status"
    assert_rows_approx_equal(
        audit.window_description(spark, explored), columns, expected
    )


def test_capacity_events_aggregate_by_month_and_reconcile_with_checkpoints(
    spark, tmp_path
):
    events = [
        (1, "P1", "4.500,00", "15/01/2024"),
        (2, "P1", "1500.00", "2024-01-31"),
        (2, "P1", "1500.00", "2024-01-31"),
        (3, "P2", "0", "01/02/2024"),
        (4, "P2", "3000", "01/03/2024"),
    ]
    field_names = (
        "_id",
        "CodCEG",
        "MdaPotenciaLiberadaComercial",
        "DatLiberOpComerRealizado",
    )
    common_fields = {"NumUgUsina": "1", "SigTipoGeracao": "EOL", "SigUFUsina": "A"}
    api_result = {
        "total": 5,
        "records": [dict(zip(field_names, event)) | common_fields for event in events],
    }
    page = {"page_id": 1, "fetched_at": AUGUST, "page_offset": 0}
    data_dir = make_data_folder(
        tmp_path,
        capacity_pages=[
            page | {"body": json.dumps({"success": True, "result": api_result})}
        ],
        capacity_checkpoints=[
            checkpoint(1, "A"),
            checkpoint(2, "A", datetime(2024, 1, 31), 5.0),
        ],
    )
    totals_df = capacity_events.capacity_event_totals(spark, data_dir)
    columns = "event_month event_count plant_count added_mw cumulative_mw"
    assert_rows_approx_equal(
        totals_df, columns, [("2024-01", 2, 1, 6.0, 6.0), ("2024-03", 1, 1, 3.0, 9.0)]
    )
    reconciled_df = capacity_events.capacity_reconciliation(spark, data_dir)
    assert_rows_approx_equal(
        reconciled_df,
        "event_count released_mw coverage_pct",
        [(0, 0.0, 0.0), (2, 6.0, 120.0)],
    )


def test_upsert_keeps_latest_record_and_zero_baseline_yields_null_percentage(
    spark, tmp_path
):
    records = [
        *[record(run_id, "experiment", "e") for run_id in ("old", "base", "short")],
        record("old", "treatment", "expanding"),
        record("base", "treatment", "expanding"),
        record("short", "treatment", "rolling_12m"),
        record("base", "oot_mae_mw", 40.0, SEPTEMBER),
        record("base", "train_rows", 0.0),
        record("short", "train_rows", 5.0),
        record("short", "oot_mae_mw", 50.0),
        record("short", "oot_r2_score", 0.9),
        record("short", "oot_r2_score", NAN),
        record("base", "oot_mae_mw", 1.0),
    ]
    data_dir = make_data_folder(
        tmp_path, run_records=with_row_numbers(records, "record_id")
    )
    latest_df = runs.run_records_upsert(spark, data_dir).filter("name LIKE 'oot%'")
    assert_rows_approx_equal(
        latest_df, "record_id value_num", [(7, 40.0), (10, 50.0), (12, None)]
    )
    columns = (
        "run_id baseline_run_id mae_delta_mw mae_delta_pct r2_delta row_reduction_pct"
    )
    expected = [("short", "base", 10.0, 25.0, None, None)]
    assert_rows_approx_equal(runs.treatment_deltas(spark, data_dir), columns, expected)
