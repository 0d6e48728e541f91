"""Consistency checks for the monitoring runs archived in the lake.

A run consists of a summary ``monitoring/FOLDER/NAME.json`` plus ``NAME.html`` and
``NAME.hourly.csv`` in the same folder. Files are reduced map-side to avoid shuffling their content.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, regexp_extract

from galeworks.functions import first_matching_label, alias_all
from galeworks.functions.numbers import parse_decimal
from galeworks.functions.text import parse_json_object
from galeworks.operators.dedupe import keep_greatest
from galeworks.plans.lake.objects import csv_field, explode_csv_lines, filter_lake_files
from galeworks.plans.monitoring.execution import nmae_differs
from galeworks.sources.landed import read_table

SUMMARY_SCHEMA = """
    execution_id string, model struct<run_id: string>,
    performance struct<evaluated_rows: double, current_nmae_pct: double>"""
HOURLY_STRING_COLUMNS = ("execution_id", "model_run_id", "truth_valid")
HOURLY_NUMERIC_COLUMNS = ("predicted_mw", "observed_mw", "capacidade_mw")


def _filter_run_files(objects: DataFrame, suffix: str) -> DataFrame:
    """Return the archived files with the given suffix; ``run`` is the key without that suffix."""
    pattern = rf"\A(monitoring/[^/]+/[^/]+){re.escape(suffix)}\z"
    files = filter_lake_files(objects, "monitoring/", suffix).filter(
        col("object_key").rlike(pattern)
    )
    return files.withColumn("run", regexp_extract("object_key", pattern, 1))


def read_summaries(objects: DataFrame) -> DataFrame:
    """Parse every summary file; ``summary`` is null if the content is not a JSON object."""
    return _filter_run_files(objects, ".json").select(
        "run",
        "last_modified",
        *alias_all(
            summary_key="object_key",
            summary=parse_json_object("content", SUMMARY_SCHEMA),
        ),
    )


def read_hourly_lines(objects: DataFrame) -> DataFrame:
    """Parse hourly files into typed rows; an empty file yields one row with ``is_line`` false."""
    return explode_csv_lines(
        _filter_run_files(objects, ".hourly.csv").select("run", "content")
    ).select(
        "run",
        isnotnull("fields").alias("is_line"),
        *[csv_field(name).alias(name) for name in HOURLY_STRING_COLUMNS],
        *[
            parse_decimal(csv_field(name)).alias(name)
            for name in HOURLY_NUMERIC_COLUMNS
        ],
    )


def check_latest_runs(objects: DataFrame) -> DataFrame:
    """Check that each folder's latest run has all its files, with matching run IDs."""
    id_fields = {
        "execution_id": "summary.execution_id",
        "model_run_id": "summary.model.run_id",
    }
    has_ids = " AND ".join(f"{path} IS NOT NULL" for path in id_fields.values())
    summaries = read_summaries(objects).selectExpr(
        "split(run, '/')[1] AS folder",
        "run",
        "last_modified",
        "summary_key",
        *[f"if({has_ids}, {path}, NULL) AS {name}" for name, path in id_fields.items()],
    )
    shared_ids = {
        f"every_{name}": f"""if(min({name}) = max({name}) AND count({name}) = count_if(is_line),
            min({name}), NULL)"""
        for name in id_fields
    }
    hourly_by_run = read_hourly_lines(objects).groupBy("run")
    html_reports = _filter_run_files(objects, ".html").selectExpr(
        "run", "true AS has_page"
    )
    status = first_matching_label(
        BAD_SUMMARY="execution_id IS NULL",
        MISSING_FILE="has_page IS NULL OR hourly_rows IS NULL",
        OTHER_EXECUTION="hourly_rows > 0 AND NOT every_execution_id <=> execution_id",
        OTHER_MODEL="hourly_rows > 0 AND NOT every_model_run_id <=> model_run_id",
        otherwise="OK",
    )
    return (
        keep_greatest(summaries, ["folder"], ["last_modified", "summary_key"])
        .join(
            hourly_by_run.agg(
                *alias_all(hourly_rows="count_if(is_line)", **shared_ids)
            ),
            "run",
            "left",
        )
        .join(html_reports, "run", "left")
        .select(
            "folder", "summary_key", *id_fields, "hourly_rows", status.alias("status")
        )
    )


def check_summaries(objects: DataFrame) -> DataFrame:
    """Reconcile each run's hourly file with the row count and NMAE in its summary."""
    valid_filter = """FILTER (WHERE truth_valid = 'True' AND capacidade_mw > 0
        AND predicted_mw IS NOT NULL AND observed_mw IS NOT NULL)"""
    aggregates = alias_all(
        valid_lines=f"count(*) {valid_filter}",
        nmae_pct=f"100 * avg(abs(predicted_mw - observed_mw)) {valid_filter} / max(capacidade_mw) {valid_filter}",
    )
    status = first_matching_label(
        BAD_SUMMARY="summary IS NULL",
        MISSING_FILE="valid_lines IS NULL",
        ROWS_DIFFER="valid_lines != coalesce(summary.performance.evaluated_rows, 0)",
        NMAE_DIFFERS=expr("valid_lines > 0")
        & nmae_differs("nmae_pct", "summary.performance.current_nmae_pct"),
        otherwise="OK",
    )
    hourly_metrics = read_hourly_lines(objects).groupBy("run").agg(*aggregates)
    joined = read_summaries(objects).join(hourly_metrics, "run", "left")
    return joined.select("summary_key", status.alias("status"))


def latest_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monitoring run in each report folder with its consistency status."""
    return check_latest_runs(read_table(spark, data_dir, "lake_objects"))


def report_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every archived run's hourly file matches its summary."""
    return check_summaries(read_table(spark, data_dir, "lake_objects"))
