"""Tests for raw feed ingestion. All corrupt values and documents are synthetic."""

import json
from datetime import date, datetime

import pytest

from galeworks.errors import DataQualityError, SchemaError
from galeworks.plans.ingest.capacity_events import extract_events
from galeworks.plans.ingest.checkpoints import checkpoint_load
from galeworks.plans.ingest.weather_files import ingest_weather_files
from galeworks.sources.stored import StoredTable, hourly_table
from tests.building import (
    NAN,
    OCTOBER,
    checkpoint,
    make_data_folder,
    make_df,
    make_lake_object,
    with_row_numbers,
    to_sorted_tuples,
)
from tests.comparing import assert_matches_sql

MIDNIGHT = datetime(2026, 10, 1)


def test_weather_columns_are_matched_by_name_and_validated_against_schema(
    spark, tmp_path
):
    header = "wind_speed_100m,date,temperature_2m,wind_direction_100m"
    contents = {
        "good": f"\n{header}\n\n7.5,2026-10-01T03:00:00Z,20,360\n",
        "bad": f"{header}\n 7,2026-10-01T03:00:00Z,20,0\n7,2026-10-01T03:00:00Z,20,0,\n",
        "twice": "date,date,Extra,temperature_2m\n1\n",
        "empty": "",
    }
    files = [
        make_lake_object(f"landing/weather/{name}.csv", text)
        for name, text in contents.items()
    ]
    validation_df = ingest_weather_files(
        make_df(spark, "lake_objects", files), str(tmp_path)
    )
    assert [row[1:] for row in to_sorted_tuples(validation_df)] == [
        ("", "", 2, 2, False),
        ("date,temperature_2m,wind_direction_100m,wind_speed_100m", "", 0, None, False),
        ("", "", 1, 0, True),
        ("wind_direction_100m,wind_speed_100m", "Extra,date", 1, None, False),
    ]
    weather_df = StoredTable(spark, f"{tmp_path}/weather").read().drop("object_key")
    assert to_sorted_tuples(weather_df) == [(OCTOBER, 20.0, 7.5, 360.0)]
    assert StoredTable(spark, f"{tmp_path}/quarantine/files").read().count() == 3


def test_rejected_duplicate_checkpoint_still_marks_later_rows_as_duplicates(
    spark, tmp_path
):
    march = datetime(2024, 3, 1)
    may = datetime(2024, 5, 1)
    rows = [
        checkpoint(1, notes=""),
        checkpoint(2, since=march, edition=1),
        checkpoint(3, since=march),
        checkpoint(4, since=may, capacity=NAN),
        checkpoint(5, since=may, notes=None),
        checkpoint(6, since=may, publication_date=march),
        checkpoint(7, since=may, notes='a "long",\nnote'),
    ]
    data_dir = make_data_folder(tmp_path, capacity_checkpoints=rows)
    result = assert_matches_sql(spark, data_dir, checkpoint_load).sort_by("line_id")
    expected_statuses = "VALID REPEATED REPEATED BAD_VALUE NULL_FIELD BAD_DATES VALID"
    assert result["status"].to_pylist() == expected_statuses.split()
    assert result["available_until"].to_pylist() == [may, *[None] * 6]
    with pytest.raises(DataQualityError, match="valid checkpoint"):
        checkpoint_load(
            spark, make_data_folder(tmp_path / "bad", capacity_checkpoints=rows[3:6])
        )


def make_unit_record(record_id, kilowatts="4.500,00", **overrides):
    record = {
        "_id": record_id,
        "CodCEG": "WF.1 ",
        "NumUgUsina": "01",
        "SigTipoGeracao": " eol",
        "SigUFUsina": "norte",
        "MdaPotenciaLiberadaComercial": kilowatts,
        "DatLiberOpComerRealizado": "03/02/2026",
    }
    return record | overrides


def page(*records, success=True):
    return json.dumps({"success": success, "result": {"total": 9, "records": records}})


def make_pages(spark, *bodies):
    return make_df(
        spark,
        "capacity_pages",
        with_row_numbers([{"body": body} for body in bodies], "page_id"),
    )


def test_deduplication_uses_first_record_per_id_even_if_invalid(spark, tmp_path):
    pages_df = make_pages(
        spark,
        page(make_unit_record(1, "9"))[:-1],
        page(make_unit_record(1, "9"), success=False),
        page(
            make_unit_record(1),
            make_unit_record(2, "0"),
            make_unit_record(None),
            make_unit_record(3, SigTipoGeracao="UFV"),
        ),
        page(
            make_unit_record(1, "9"),
            make_unit_record(2),
            make_unit_record(2**62, "4500.00"),
        ),
    )
    result = extract_events(pages_df, str(tmp_path))
    expected = [
        (record_id, date(2026, 2, 3), "WF.1", "01", "NORTE", 4.5)
        for record_id in (1, 2**62)
    ]
    assert to_sorted_tuples(result.events) == expected
    assert (result.invalid_records, result.total_mw) == (2, 9.0)
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine/pages").read()
    assert to_sorted_tuples(quarantine_df, "page_id", "reason") == [
        (1, "MALFORMED"),
        (2, "FAILED"),
    ]


def test_extract_events_fails_on_schema_drift_or_no_valid_events(spark, tmp_path):
    with pytest.raises(SchemaError, match="CodCEG"):
        extract_events(
            make_pages(spark, page(make_unit_record(1, CodCEG=None))), str(tmp_path)
        )
    with pytest.raises(DataQualityError, match="No valid wind capacity event"):
        extract_events(
            make_pages(spark, page(make_unit_record(1, "-5"))), str(tmp_path)
        )
