"""Tests for request and forecast scoring. Malformed items are synthetic."""

from datetime import datetime

import pytest

from galeworks.plans.scoring import requests
from galeworks.sources.landed import read_table
from galeworks.sources.stored import StoredTable
from tests.building import (
    HOUR,
    INF,
    NAN,
    OCTOBER,
    champion,
    checkpoint,
    make_data_folder,
    item,
    model,
    with_row_numbers,
    make_request,
    to_sorted_tuples,
)
from tests.comparing import assert_matches_sql

ITEMS = [
    item("2026-10-01T03:00:00Z", 10.0),
    item("2026-10-01T01:00:00-03:00", 20.0),
    item("2026-10-01T04:00:00", 60.0),
    item("2026-10-02T04:00:00", 150.0),
]


def make_forecast(forecast_id, times, issued_at=OCTOBER + HOUR / 2, **overrides):
    weather = {
        "wind_speed_100m": 20.0,
        "wind_direction_100m": 0.0,
        "temperature_2m": 25.0,
    }
    weather_series = {name: [value] * len(times) for name, value in weather.items()}
    hourly = {"time": times, **weather_series, **overrides}
    return {
        "forecast_id": forecast_id,
        "state": "NORTE",
        "issued_at": issued_at,
        "hourly": hourly,
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    times = [
        f"{datetime(2026, 10, 1) + offset * HOUR:%Y-%m-%dT%H:%M}"
        for offset in range(48)
    ]
    return make_data_folder(
        tmp_path_factory.mktemp("scoring"),
        model_versions=[model("NORTE", "1", 0.0, {"wind_speed_roll_mean_3h": 0.01})],
        alias_events=with_row_numbers([champion("NORTE", "1")], "event_id"),
        capacity_checkpoints=[checkpoint(1)],
        scoring_requests=[
            make_request(1, ITEMS),
            make_request(2, ITEMS[::-1]),
            make_request(3, None),
            make_request(4, [*ITEMS, None, item("soon")]),
            make_request(5, [item("2026-10-01T03:00:00", NAN, temperature_2m=9.0)]),
            make_request(6, ITEMS, "SUL"),
            make_request(7, [*ITEMS, item("2019-05-01T00:00:00")]),
        ],
        forecast_responses=[
            make_forecast(1, times),
            make_forecast(2, times[:3], temperature_2m=[25.0, INF, None]),
            make_forecast(3, times, temperature_2m=[25.0]),
            make_forecast(4, [*times, "2026-10-03T24:00"]),
            make_forecast(5, times, issued_at=OCTOBER + 48 * HOUR),
            make_forecast(6, times) | {"hourly": None},
        ],
    )


def test_batch_scoring_is_all_or_nothing_and_order_independent(spark, folder, tmp_path):
    requests_df = read_table(spark, folder, "scoring_requests")
    scored_df = requests.score_requests(
        requests_df, requests.load_scorer(spark, folder), str(tmp_path)
    )
    predicted_mw = [
        mw
        for *_, mw in to_sorted_tuples(scored_df, "batch_id", "item_no", "predicted_mw")
    ]
    assert predicted_mw == pytest.approx([10, 30, 30, 100, 100, 30, 30, 10])
    rejected_df = StoredTable(spark, f"{tmp_path}/reports/rejected").read()
    reasons = [
        reason for _, reason in to_sorted_tuples(rejected_df, "batch_id", "reason")
    ]
    assert reasons == ["EMPTY", "INVALID", "INVALID", "NO_MODEL", "NO_CAPACITY"]


def test_validation_reports_first_invalid_field(spark, folder):
    result = assert_matches_sql(spark, folder, requests.scoring_request_validation)
    invalid_fields = result.sort_by("batch_id")["first_bad_field"].to_pylist()
    assert invalid_fields == [None, None, None, "date", "wind_speed_100m", None, None]


def test_prediction_parity_tolerates_only_rounding_error(spark, tmp_path):
    restored_overrides = [
        {"predicted_mw": 50 + 1e-10},
        {"predicted_fc": 0.5001},
        {"predicted_fc": NAN},
    ]
    restored_overrides += [{"date": OCTOBER + HOUR}, {"site": "elsewhere"}]
    base_response = {
        "item_no": 0,
        "date": OCTOBER,
        "predicted_fc": 0.5,
        "predicted_mw": 50.0,
    }
    responses = [
        {"probe_id": probe_id, **base_response, **site_fields}
        for probe_id, overrides in enumerate(restored_overrides)
        for site_fields in (
            {"site": "source"},
            {"site": "source"},
            {"site": "restored"} | overrides,
        )
    ]
    data_dir = make_data_folder(tmp_path, probe_responses=responses)
    result = assert_matches_sql(spark, data_dir, requests.prediction_parity).sort_by(
        "probe_id"
    )
    assert result["passed"].to_pylist() == [True, False, False, False, False]
