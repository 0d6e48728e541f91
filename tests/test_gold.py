"""Tests for features, audits and the jobs that publish Gold snapshots."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from galeworks.errors import SchemaError, SnapshotError
from galeworks.plans.columns import FEATURE_COLUMNS
from galeworks.plans.gold import audit, features, history
from galeworks.plans.ingest.checkpoints import build_capacity_steps
from galeworks.sources.landed import table_path
from galeworks.sources.stored import StoredTable, hourly_table
from tests.building import (
    HOUR,
    INF,
    NAN,
    OCTOBER,
    checkpoint,
    make_data_folder,
    make_df,
    make_hour,
    with_row_numbers,
    to_sorted_tuples,
)
from tests.comparing import assert_matches_sql
from tests.measuring import measure_action

NOVEMBER = datetime(2026, 11, 1, 3)
ROLLING_MEAN_COLUMN = "wind_speed_roll_mean_3h"
FAULTY_HISTORY = with_row_numbers(
    [
        make_hour("NORTE", OCTOBER, 10.0, 0.0),
        make_hour("NORTE", OCTOBER + HOUR, 20.0, temperature_2m=-0.1),
        make_hour("NORTE", OCTOBER + 2 * HOUR, 30.0, 999.0),
        make_hour("NORTE", OCTOBER + 3 * HOUR, NAN),
        make_hour("NORTE", OCTOBER + 3 * HOUR, 25.0),
        make_hour("NORTE", OCTOBER + 9 * HOUR, 40.0, -1.0),
        make_hour("NORTE", OCTOBER + 8.5 * HOUR, 99.0, capacidade_mw=0.0),
        make_hour("SUL", OCTOBER, generation=INF),
    ],
    "row_id",
)


@pytest.fixture(scope="module")
def lines(spark):
    valid_rows = [
        checkpoint(1),
        checkpoint(2, "ABERTO"),
        checkpoint(3, "NOVO", NOVEMBER - HOUR),
    ]
    return make_df(
        spark, "capacity_checkpoints", [*valid_rows, checkpoint(4, capacity=0.0)]
    )


@pytest.fixture(scope="module")
def steps(lines):
    return build_capacity_steps(lines)


def test_features_use_first_load_only_and_do_not_span_time_gaps(spark):
    features_df = features.prepare_features(
        make_df(spark, "hourly_history", FAULTY_HISTORY)
    )
    assert to_sorted_tuples(
        features_df,
        "state",
        "date",
        ROLLING_MEAN_COLUMN,
        "target_fc",
        "wind_temp_ratio",
    ) == [
        ("NORTE", OCTOBER, 10.0, 0.0, 0.4),
        ("NORTE", OCTOBER + 2 * HOUR, 20.0, 1.0, 1.2),
        ("NORTE", OCTOBER + 9 * HOUR, 40.0, None, 1.6),
        ("SUL", OCTOBER, 20.0, None, 0.8),
    ]
    assert features.select_features(features_df).columns == FEATURE_COLUMNS
    precomputed_df = features.prepare_features(
        features_df.withColumn(ROLLING_MEAN_COLUMN, lit(7.0))
    )
    assert set(to_sorted_tuples(precomputed_df, ROLLING_MEAN_COLUMN)) == {(7.0,)}
    with pytest.raises(SchemaError, match="temperature_2m"):
        features.prepare_features(features_df.drop("temperature_2m"))


def test_rejected_history_rows_are_quarantined_with_reason(spark, tmp_path):
    history_df = make_df(spark, "hourly_history", FAULTY_HISTORY)
    assert history.clean_and_quarantine(history_df, str(tmp_path)).count() == 5
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine/history").read()
    reasons = dict(to_sorted_tuples(quarantine_df, "row_id", "reason"))
    assert reasons == {4: "BAD_WEATHER", 5: "REPEATED_LOAD", 7: "OFF_GRID"}


@pytest.mark.parametrize(
    "query",
    [audit.gold_audit, audit.history_column_checks, history.reload_differences],
    ids=lambda query: query.__name__,
)
def test_reports_on_faulty_history_match_reference_sql(spark, tmp_path, query):
    tables = {"hourly_history": FAULTY_HISTORY, "capacity_checkpoints": [checkpoint(1)]}
    assert assert_matches_sql(
        spark, make_data_folder(tmp_path, **tables), query
    ).num_rows


def test_audit_rejects_empty_snapshot_or_missing_column(spark, tmp_path):
    with pytest.raises(SnapshotError, match="no rows"):
        audit.gold_audit(spark, make_data_folder(tmp_path / "empty", hourly_history=[]))
    data_dir = make_data_folder(
        tmp_path / "incomplete", capacity_checkpoints=[checkpoint(1)]
    )
    incomplete_df = make_df(spark, "hourly_history", FAULTY_HISTORY).drop("target_fc")
    incomplete_df.write.parquet(table_path(data_dir, "hourly_history"))
    with pytest.raises(SchemaError, match="target_fc"):
        audit.gold_audit(spark, data_dir)


def test_compare_loads_shuffles_only_days_with_duplicates(spark):
    off_grid = OCTOBER + HOUR / 2
    base_rows = [make_hour("NORTE", OCTOBER + n * HOUR) for n in range(960)]
    duplicate_rows = [
        make_hour("NORTE", OCTOBER, 21.0),
        make_hour("SUL", off_grid),
        make_hour("SUL", off_grid, NAN),
    ]
    loads_df = make_df(
        spark, "hourly_history", with_row_numbers(base_rows + duplicate_rows, "row_id")
    )
    actual = []
    metrics = measure_action(
        spark, lambda: actual.extend(to_sorted_tuples(history.compare_loads(loads_df)))
    )
    assert 0 < metrics.shuffled_rows < 200
    assert actual == [
        ("NORTE", OCTOBER, "wind_speed_100m", 1, 961, 20.0, 21.0),
        ("SUL", off_grid, "wind_speed_100m", 962, 963, 20.0, None),
    ]
