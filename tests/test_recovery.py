"""Tests for backing up and restoring on-disk folders, and for serving trained champion models."""

import json
from hashlib import sha256
from pathlib import Path

import pytest

from galeworks.errors import DataQualityError, SnapshotError
from galeworks.plans.lake import recovery
from galeworks.plans.lake.backup import is_complete
from galeworks.plans.lake.recovery import back_up_folder, export_objects, restore_folder
from galeworks.plans.registry.catalog import Registry, score
from tests.building import (
    AUGUST,
    HOUR,
    champion,
    checkpoint,
    make_data_folder,
    make_df,
    make_lake_object,
    model,
    with_row_numbers,
    to_sorted_tuples,
    make_wind_series,
)

STATES = ("NORTE", "SUL", "PARADO")


def read_folder_contents(folder):
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """NORTE has an inaccurate champion and SUL has none. PARADO has a champion but no history."""
    series = [
        make_wind_series(state, AUGUST - 300 * HOUR, 1044) for state in STATES[:2]
    ]
    hourly = {
        "time": ["2026-09-01T00:00", "2026-09-01T12:00"],
        "wind_speed_100m": [8.0, 45.0],
        "wind_direction_100m": [90.0, 90.0],
        "temperature_2m": [25.0, 25.0],
    }
    responses = [
        {"state": state, "issued_at": AUGUST, "hourly": hourly} for state in STATES
    ]
    return make_data_folder(
        tmp_path_factory.mktemp("served"),
        hourly_history=with_row_numbers(sum(series, []), "row_id"),
        capacity_checkpoints=[
            checkpoint(line_no, state) for line_no, state in enumerate(STATES, 1)
        ],
        model_versions=with_row_numbers(
            [model("NORTE", "9"), model("PARADO", "1")], "model_id"
        ),
        alias_events=with_row_numbers(
            [champion("NORTE", "9"), champion("PARADO", "1")], "event_id"
        ),
        run_records=[],
        forecast_responses=with_row_numbers(responses, "forecast_id"),
    )


@pytest.fixture(scope="module")
def store(spark, tables, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    objects = [
        make_lake_object(key, key)
        for key in ("São Sé/Á b.gz", "_x/.y", "a", "a/b", "../%00/")
    ]
    objects += [
        make_lake_object(f"runs/{key}", content, bucket="artifacts")
        for key, content in (
            ("NORTE-9/a", ""),
            ("NORTE-9/b/c", "12345"),
            ("NORTE-90/a", "other"),
        )
    ]
    export_objects(make_df(spark, "lake_objects", objects), store_dir)
    Registry.started_from(spark, tables, f"{store_dir}/registry")
    return store_dir


def test_restore_recovers_all_files_and_rejects_corruption_or_non_empty_destination(
    spark, store, tmp_path
):
    original_files = read_folder_contents(store)
    snapshot_dir = f"{tmp_path}/snapshot"
    restore_dir = f"{tmp_path}/restored"
    assert to_sorted_tuples(back_up_folder(spark, store, snapshot_dir)) == [
        ("PARADO", "1", "PARADO-1")
    ]
    assert to_sorted_tuples(restore_folder(spark, snapshot_dir, restore_dir)) == [
        ("NORTE", "9", "NORTE-9", 2, 5, sha256(b"").hexdigest()),
        ("PARADO", "1", "PARADO-1", 0, 0, None),
    ]
    assert (
        read_folder_contents(restore_dir)
        == read_folder_contents(store)
        == original_files
    )
    assert original_files["lake/São Sé/Á b.gz"] == "São Sé/Á b.gz".encode()
    assert sum(key.startswith("lake/") for key in original_files) == 5

    with pytest.raises(SnapshotError, match="not empty"):
        restore_folder(spark, snapshot_dir, restore_dir)
    next(Path(snapshot_dir).glob("files/*/lake/a/b")).write_text("A/B")
    with pytest.raises(DataQualityError, match="differs from its manifest"):
        restore_folder(spark, snapshot_dir, f"{tmp_path}/again")
    assert not Path(tmp_path, "again").exists()


def test_source_modified_during_backup_leaves_incomplete_snapshot(
    spark, tmp_path, monkeypatch
):
    def hash_then_modify_source(spark, folder, copy_to=None):
        listing = original_hash_folder(spark, folder, copy_to)
        Path(source_dir, "late").write_text("arrived during the export")
        return listing

    source_dir = f"{tmp_path}/lake"
    snapshot_dir = f"{tmp_path}/backup"
    original_hash_folder = recovery.hash_folder
    export_objects(
        make_df(spark, "lake_objects", [make_lake_object("a", "a")]), source_dir
    )
    monkeypatch.setattr(recovery, "hash_folder", hash_then_modify_source)
    with pytest.raises(DataQualityError, match="changed during the export"):
        back_up_folder(spark, source_dir, snapshot_dir)
    assert not is_complete(spark, snapshot_dir)
    with pytest.raises(SnapshotError, match="incomplete"):
        restore_folder(spark, snapshot_dir, f"{tmp_path}/restored")
    with pytest.raises(SnapshotError, match="inside its source"):
        back_up_folder(spark, source_dir, f"file://{source_dir}/backup")
