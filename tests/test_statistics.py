"""Check hypothesis tests, sampling and estimators against brute-force reference implementations."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from galeworks.operators.unit_root import augmented_dickey_fuller, unit_root_p_value
from galeworks.plans.exploration import profiles, relations
from galeworks.plans.gold.history import read_observed_hours
from tests import by_hand
from tests.comparing import assert_matches_sql, run_sql


@pytest.fixture(scope="module")
def observed(mixed_data):
    return run_sql("observed_hours", mixed_data).to_pandas().sort_values("date")


@pytest.fixture(scope="module")
def fleet_values(medium_data):
    return run_sql("local_features", medium_data).to_pandas().set_index("local_month")


def ecdf_differences(first, second):
    """Return the difference between two samples' empirical CDFs at every observed value."""
    points = np.concatenate([first, second])
    ecdfs = [
        np.sort(sample).searchsorted(points, "right") / len(sample)
        for sample in (first, second)
    ]
    return ecdfs[0] - ecdfs[1]


def fit_adf_regression(values, lag, start_index):
    """Return the ADF regression's residual sum of squares and the lagged level's t-statistic.

    Differences before ``start_index`` are used only as lags, not as targets.
    """
    diffs = np.diff(values)
    rows = [[values[t], 1, *diffs[t - lag : t]] for t in range(start_index, len(diffs))]
    design = np.array(rows)
    target = diffs[start_index:]
    coefficients, (rss,), *_ = np.linalg.lstsq(design, target)
    variance = (
        rss / (len(target) - len(coefficients)) * np.linalg.inv(design.T @ design)[0, 0]
    )
    return rss, coefficients[0] / math.sqrt(variance)


def test_adf_result_is_independent_of_block_size(spark, mixed_data, observed):
    expected = []
    for state, series in observed.groupby("state")["mw"]:
        values, max_lag = series.to_numpy(), math.ceil(12 * (len(series) / 100) ** 0.25)
        expected.append({"state": state, "row_count": len(values), "max_lag": max_lag})
        if state != "PARADO":
            rss_by_lag = [
                fit_adf_regression(values, lag, max_lag)[0]
                for lag in range(max_lag + 1)
            ]
            num_obs = len(values) - 1 - max_lag
            lag = np.argmin(num_obs * np.log(rss_by_lag) + 2 * np.arange(max_lag + 1))
            expected[-1] |= {
                "used_lag": lag,
                "adf_statistic": fit_adf_regression(values, lag, lag)[1],
            }
    by_hand.assert_close(
        relations.stationarity_test(spark, mixed_data), expected, ["state"]
    )
    hours_df = read_observed_hours(spark, mixed_data)
    small_block_result = augmented_dickey_fuller(
        hours_df, ["state"], "date", "wind_generation_mw", 149
    )
    by_hand.assert_close(small_block_result, expected, ["state"])


def test_unit_root_p_values_match_published_critical_values():
    p_values = map(unit_root_p_value, (-50, -3.4304, -2.8615, -2.5668, -0.44, 50))
    assert list(p_values) == pytest.approx([0, 0.01, 0.05, 0.1, 0.9, 1], abs=0.004)


def test_kruskal_wallis_skips_states_with_one_quarter(spark, mixed_data, observed):
    state_pdf = observed.query("state == 'LONGO'")
    n = len(state_pdf)
    tie_counts = state_pdf["mw"].value_counts()
    ranks = state_pdf["mw"].rank().groupby(state_pdf["date"].dt.quarter)
    uncorrected_h = 12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.size()).sum() - 3 * (
        n + 1
    )
    h = uncorrected_h / (1 - (tie_counts**3 - tie_counts).sum() / (n**3 - n))
    expected = [
        {"state": "LONGO", "h_statistic": h, "p_value": math.erfc(math.sqrt(h / 2))}
    ]
    by_hand.assert_close(
        relations.quarter_rank_test(spark, mixed_data), expected, ["state"]
    )


@pytest.mark.parametrize(
    "query",
    [
        relations.correlation_matrix,
        relations.rank_correlation,
        profiles.history_profile,
    ],
    ids=lambda query: query.__name__,
)
def test_constant_series_statistics_match_reference_sql(spark, mixed_data, query):
    assert_matches_sql(spark, mixed_data, query)
