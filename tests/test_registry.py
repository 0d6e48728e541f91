"""Tests for champion and metric name resolution, the promotion gate and end-to-end training."""

import json
from datetime import UTC, datetime

import pytest

from galeworks.errors import DataQualityError
from galeworks.plans.defaults import DECIDED_AT, OOT_MONTH
from galeworks.plans.gold.features import read_labelled
from galeworks.plans.ingest.checkpoints import read_capacity_steps
from galeworks.plans.measures import metric_columns
from galeworks.plans.registry.catalog import Catalog, Registry, score
from galeworks.plans.registry.evaluation import unscorable_versions
from galeworks.plans.registry.runs import (
    merge_run_records,
    get_latest_records,
    resolve_metrics,
    build_version_lineage,
)
from galeworks.runtime import materialize, create_small_df
from galeworks.sources.landed import table_path
from galeworks.sources.stored import StoredTable
from tests.building import (
    AUGUST,
    HOUR,
    NAN,
    OCTOBER,
    champion,
    checkpoint,
    make_data_folder,
    make_df,
    make_hour,
    model,
    with_row_numbers,
    to_sorted_tuples,
    make_wind_series,
)


def test_metric_with_multiple_legacy_names_is_ambiguous(spark):
    metrics_by_run = {
        "plain": [("mae", 1.0), ("mae_2025", 2.0)],
        "old": [("mae", 1.0), ("mae", NAN), ("mae_2025", 2.0), ("mae_26", 3.0)],
        "two": [("mae_2025", 2.0), ("mae_2026", 2.0)],
        "none": [("MAE", 1.0), ("mae_2025\n", 1.0)],
    }
    records = [
        {
            "run_id": run_id,
            "kind": "metric",
            "name": name,
            "value_num": value,
            "logged_at": AUGUST,
        }
        for run_id, metrics in metrics_by_run.items()
        for name, value in metrics
    ]
    resolved_df = resolve_metrics(
        make_df(spark, "run_records", with_row_numbers(records, "record_id")), ["mae"]
    )
    assert to_sorted_tuples(resolved_df, "run_id", "resolution", "metric_value") == [
        ("none", "MISSING", None),
        ("old", "LEGACY", 2.0),
        ("plain", "CANONICAL", 1.0),
        ("two", "AMBIGUOUS", None),
    ]


def test_champion_never_falls_back_to_earlier_alias_event(spark, tmp_path):
    events = [champion(state, "1") for state in "ABC"]
    events += [
        champion("A", None),
        champion("B", "7"),
        champion("C", None, set_at=AUGUST - HOUR),
    ]
    versions = [
        model("A", "1"),
        model("B", "1"),
        model("C", "1", terms={"retired": 1.0}),
    ]
    tables = {
        "alias_events": with_row_numbers(events, "event_id"),
        "model_versions": versions,
    }
    catalog = Catalog(spark, make_data_folder(tmp_path, **tables))
    assert to_sorted_tuples(catalog.champions(), "state", "scorable") == [("C", False)]
    assert to_sorted_tuples(
        unscorable_versions(catalog.models()), "missing_features"
    ) == [("retired",)]


def test_merge_run_records_is_append_only_until_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    file_sets = []
    base_record = {"run_id": "r", "kind": "tag", "name": "n", "logged_at": AUGUST}
    for record_id in range(4):
        batch_df = make_df(
            spark, "run_records", [base_record | {"record_id": record_id}]
        )
        merge_run_records(table, batch_df, compact_every=3)
        file_sets.append(set(table.read().inputFiles()))
    assert (
        file_sets[0] < file_sets[1]
        and not file_sets[1] & file_sets[2]
        and file_sets[2] < file_sets[3]
    )
    assert table.read().count() == 2
    assert to_sorted_tuples(get_latest_records(table.read()), "record_id") == [(3,)]


@pytest.fixture(scope="module")
def training_data(spark, tmp_path_factory):
    """NORTE has an inaccurate champion and SUL has none.

    SUJO has no capacity checkpoint, so it fails its audit.
    """
    series = [
        make_wind_series(state, AUGUST - 300 * HOUR, 1044)
        for state in ("NORTE", "SUL", "SUJO")
    ]
    return make_data_folder(
        tmp_path_factory.mktemp("training"),
        hourly_history=with_row_numbers(sum(series, []), "row_id"),
        capacity_checkpoints=[checkpoint(1), checkpoint(2, "SUL")],
        model_versions=with_row_numbers([model("NORTE", "9")], "model_id"),
        alias_events=with_row_numbers([champion("NORTE", "9")], "event_id"),
    )
