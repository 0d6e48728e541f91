"""Tests for backup, restore and archived run validation. Corrupt files are synthetic."""

import json

import pytest

from galeworks.errors import DataQualityError, SnapshotError
from galeworks.plans.lake.backup import create_backup, restore
from galeworks.plans.monitoring.archive import (
    latest_monitoring_report,
    report_consistency,
)
from galeworks.sources.stored import publish
from tests.building import make_data_folder, make_df, make_lake_object, to_sorted_tuples
from tests.comparing import assert_matches_sql

OBJECTS = [
    make_lake_object("a", b""),
    make_lake_object("a/../é ", b"\xff\x00"),
    make_lake_object("B", b""),
]


def store(spark, objects):
    return make_df(spark, "lake_objects", objects).drop("site")


def test_restore_is_lossless_and_never_overwrites(spark, tmp_path):
    backup_path = f"{tmp_path}/backup"
    restore_path = f"{tmp_path}/store"
    manifest_df = create_backup(spark, lambda: store(spark, OBJECTS), backup_path)
    assert [key for _, key in to_sorted_tuples(manifest_df, "entry", "object_key")] == [
        "B",
        "a",
        "a/../é ",
    ]
    assert to_sorted_tuples(
        restore(spark, backup_path, restore_path), "object_count", "total_bytes"
    ) == [(3, 2)]
    assert to_sorted_tuples(spark.read.parquet(restore_path)) == to_sorted_tuples(
        store(spark, OBJECTS)
    )
    with pytest.raises(SnapshotError, match="not empty"):
        restore(spark, backup_path, restore_path)

    publish(
        store(spark, [*OBJECTS[:2], make_lake_object("B", b"altered")]),
        f"{backup_path}/objects",
    )
    with pytest.raises(DataQualityError, match="differs from its manifest"):
        restore(spark, backup_path, f"{tmp_path}/other")


def test_backup_of_changing_source_is_incomplete_and_can_be_retried(spark, tmp_path):
    listings = iter([OBJECTS, OBJECTS[:2]])
    with pytest.raises(DataQualityError, match="changed during the export"):
        create_backup(spark, lambda: store(spark, next(listings)), str(tmp_path))
    with pytest.raises(SnapshotError, match="incomplete"):
        restore(spark, str(tmp_path), f"{tmp_path}/store")
    assert (
        create_backup(spark, lambda: store(spark, OBJECTS[:2]), str(tmp_path)).count()
        == 2
    )


def test_backup_rejects_duplicate_keys(spark, tmp_path):
    with pytest.raises(DataQualityError, match="more than once"):
        create_backup(spark, lambda: store(spark, OBJECTS + OBJECTS[:1]), str(tmp_path))


def make_archived_run(folder, csv_lines, rows=1, nmae=10.0, cut=None):
    performance = {"evaluated_rows": rows, "current_nmae_pct": nmae}
    summary = {
        "execution_id": "e",
        "model": {"run_id": "r"},
        "performance": performance,
    }
    header = "execution_id,model_run_id,date,predicted_mw,observed_mw,capacidade_mw,truth_valid"
    files = {"json": json.dumps(summary)[:cut], "html": "<html></html>"}
    if csv_lines is not None:
        files["hourly.csv"] = "\n".join([header, *csv_lines, ""])
    return [
        make_lake_object(f"monitoring/{folder}/run.{suffix}", content)
        for suffix, content in files.items()
    ]


def test_archived_runs_are_validated_against_their_files(spark, tmp_path):
    valid_line = "e,r,d,50,40,100,True"
    objects = [
        *make_archived_run(
            "1", [valid_line, "", "e,r,d,50,,900,False", "e,r,d,nan,1,900,True"]
        ),
        *make_archived_run("2", [valid_line], cut=-1),
        *make_archived_run("3", None),
        *make_archived_run("4", [valid_line, "x,r,d,50,40,100,True"]),
        *make_archived_run("5", [valid_line, "e"], nmae=10.00001),
        *make_archived_run("6", [], rows=None, nmae=None),
    ]
    data_dir = make_data_folder(tmp_path, lake_objects=objects)
    expected = {
        latest_monitoring_report: "OK BAD_SUMMARY MISSING_FILE OTHER_EXECUTION OTHER_MODEL OK",
        report_consistency: "OK BAD_SUMMARY MISSING_FILE ROWS_DIFFER NMAE_DIFFERS OK",
    }
    for query, statuses in expected.items():
        result = assert_matches_sql(spark, data_dir, query).sort_by("summary_key")
        assert result["status"].to_pylist() == statuses.split()
