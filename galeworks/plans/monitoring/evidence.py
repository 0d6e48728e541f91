"""Find the latest completed monitoring run, validate its files and package them.

Only the run's outputs are read; nothing is rescored. A run with inconsistent files is rejected,
with no fallback to an older run.
"""

from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, regexp_extract, struct

from galeworks.errors import SnapshotError
from galeworks.functions.clock import LOCAL_TIMEZONE, Month
from galeworks.operators.rules import require_no_violations
from galeworks.plans.defaults import MONITORED_MONTH
from galeworks.plans.monitoring.execution import Execution, WindowSource, monitor
from galeworks.plans.registry.catalog import Catalog
from galeworks.runtime import (
    run_concurrently,
    broadcast_if_small,
    new_execution_id,
    new_run_folder,
)
from galeworks.sources.files import FileSystem
from galeworks.sources.folders import hash_folder, list_files
from galeworks.sources.landed import table_path
from galeworks.sources.stored import StoredTable, publish

SUMMARY_VERSION_PATTERN = r"^([^/]+)/summary/_versions/\d+\.json$"


def find_latest_execution(spark: SparkSession, reports_dir: str) -> Execution:
    """Return the run with the most recently written summary, breaking ties by greatest name."""
    run_name = regexp_extract("key", SUMMARY_VERSION_PATTERN, 1).alias("name")
    completed_runs = (
        list_files(spark, reports_dir)
        .select("modified_ns", run_name)
        .filter("name != ''")
    )
    (latest,) = completed_runs.agg(F.max(struct("modified_ns", "name"))).first()
    if latest is None:
        raise SnapshotError(f"No monitoring run under {reports_dir} is finished.")
    return Execution(spark, f"{reports_dir}/{latest.name}")


def _read_summary(execution: Execution) -> DataFrame:
    try:
        summary = broadcast_if_small(execution.summary.read())
    except (ValueError, TypeError, PySparkException, Py4JJavaError) as error:
        raise SnapshotError(
            f"The summary of {execution.folder} cannot be read."
        ) from error
    invalid_rows = summary.filter(
        ~col("execution_id").eqNullSafe(execution.id) | isnull("state")
    )
    require_no_violations(
        invalid_rows.select("state", "execution_id"),
        "Lines of the summary cannot be read.",
    )
    return summary


def read_verified_hours(execution: Execution) -> DataFrame:
    """Reconcile a run's files and return its hourly rows joined with daily and summary metrics."""
    summary = _read_summary(execution)
    hourly = execution.hourly()
    daily = execution.daily()
    drift = StoredTable(execution.spark, f"{execution.folder}/drift").read()
    runs = summary.selectExpr("execution_id", "state", "model.run_id AS model_run_id")
    actual_counts = (
        hourly.groupBy("execution_id", "state").count(),
        daily.groupBy("execution_id", "state").agg(F.sum("weather_hours")),
    )
    expected_counts = summary.select(
        "execution_id", "state", "current_window.row_count"
    )
    all_counts = expected_counts.union(actual_counts[0]).union(actual_counts[1])
    count_mismatches = (
        all_counts.groupBy(*expected_counts.columns).count().filter("count != 3")
    )
    run_concurrently(
        execution.spark,
        lambda: require_no_violations(
            hourly.join(runs, runs.columns, "left_anti").select(*runs.columns),
            "Hourly lines belong to another execution or model run.",
        ),
        lambda: require_no_violations(
            count_mismatches, "The hourly or daily file lacks hours of the summary."
        ),
        lambda: require_no_violations(
            runs.join(drift, "state", "left_anti"), "Drift results are absent."
        ),
    )
    return (
        hourly.join(daily, ["state", "local_day"])
        .join(summary, "state")
        .selectExpr(
            "state",
            "date",
            f"convert_timezone('UTC', '{LOCAL_TIMEZONE}', date) AS local_time",
            "local_day",
            "model_version",
            "model_run_id",
            "predicted_mw",
            "observed_mw",
            "error_mw",
            "status AS day_status",
            "nmae_pct AS day_nmae_pct",
            "data_drift.share AS drift_share",
            "performance.current_nmae_pct",
        )
    )


def export_evidence(
    spark: SparkSession, reports_dir: str, destination: str, day: date | None = None
) -> DataFrame:
    """Package the latest completed run under its ID and return its hourly rows.

    The package contains the run's unmodified files and a ``manifest`` of their hashes. It is
    published atomically and never overwritten. If ``day`` is given, only its rows are returned.
    """
    execution = find_latest_execution(spark, reports_dir)
    hourly = read_verified_hours(execution)
    fs = FileSystem(spark, destination)
    if not fs.exists(package_dir := f"{destination}/{execution.id}"):
        staging_dir = f"{destination}/.draft-{new_execution_id()}"
        publish(
            hash_folder(spark, execution.folder, copy_to=staging_dir),
            f"{staging_dir}/manifest",
        )
        fs.rename(staging_dir, package_dir)
    return hourly.filter(col("local_day") == str(day)) if day else hourly


def monitoring_evidence_export(
    spark: SparkSession,
    data_dir: str,
    month: Month = MONITORED_MONTH,
    day: date | None = None,
) -> DataFrame:
    """Monitor two consecutive months, then export the later run and return its hourly rows."""
    folder = new_run_folder(spark, "evidence")
    history_path = table_path(data_dir, "hourly_history")
    for current in (month.shifted(-1), month):
        windows = WindowSource(history_path, current.shifted(-1)), WindowSource(
            history_path, current
        )
        monitor(
            Catalog(spark, data_dir), *windows, f"{folder}/reports", html_report=True
        )
    return export_evidence(spark, f"{folder}/reports", f"{folder}/packages", day)
