"""Data quality audits of an hourly table as stored, including duplicate and invalid rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from galeworks.functions import first_matching_label
from galeworks.functions.clock import (
    local_month,
    format_month,
    month_last_hour,
    month_start,
)
from galeworks.functions.numbers import finite_or_null
from galeworks.operators.asof import StepFunction
from galeworks.operators.hour_grid import (
    AggregateSpec,
    count_out_of_order,
    grid_coverage,
    find_gaps,
    build_presence_bitmaps,
)
from galeworks.operators.rules import (
    all_finite,
    count_violations,
    require_no_violations,
    require_columns,
)
from galeworks.plans.columns import (
    DERIVED_COLUMNS,
    GENERATION_RANGE,
    HOUR_KEY,
    MEASUREMENT_COLUMNS,
    GROUND_TRUTH_COLUMNS,
    WEATHER_RANGES,
)
from galeworks.plans.gold.features import RATIO_DIVISOR, capacity_factor
from galeworks.plans.gold.history import read_history
from galeworks.plans.ingest.checkpoints import read_capacity_steps, with_capacity
from galeworks.sources.landed import table_path
from galeworks.sources.snapshots import load_snapshot

TOLERANCE = 1e-12
VIOLATION_COLUMNS = [
    "duplicate_rows",
    "unordered_rows",
    "null_rows",
    "range_rows",
    "target_rows",
    "uncovered_rows",
    "capacity_rows",
]


def describe_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute hourly grid coverage and, if ``row_id`` is present, count out-of-order rows."""
    return _with_unordered_count(grid_coverage(df, keys), df, keys)


def _with_unordered_count(
    coverage: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if "row_id" not in df.columns:
        return coverage.selectExpr("*", "0L AS unordered_rows")
    return coverage.join(count_out_of_order(df, keys, "row_id"), list(keys))


def window_status() -> Column:
    """Classify a ``describe_series`` row as a complete local month, a partial window or invalid."""
    month = local_month("start_date")
    return first_matching_label(
        DUPLICATE_HOURS="duplicate_rows > 0",
        OFF_GRID="off_grid",
        UNORDERED="unordered_rows > 0",
        COMPLETE_MONTH=(col("missing_hours") == 0)
        & (col("start_date") == month_start(month))
        & (col("end_date") == month_last_hour(month)),
        otherwise="PARTIAL_WINDOW",
    )


def _prepare_row_checks(
    df: DataFrame, steps: StepFunction
) -> tuple[DataFrame, dict[str, AggregateSpec]]:
    """Return the rows joined to their as-of capacity, and aggregates for row-level violations.

    Comparisons with non-finite values never match, so those values are counted only under
    ``null_rows``.
    """
    require_columns(df, [*HOUR_KEY, *MEASUREMENT_COLUMNS])
    numeric_columns = [
        *MEASUREMENT_COLUMNS,
        *[name for name in DERIVED_COLUMNS if name in df.columns],
    ]
    sanitized_df = df.withColumns(
        {name: finite_or_null(name) for name in GROUND_TRUTH_COLUMNS}
    )
    target_error = F.abs(col("target_fc") - capacity_factor())
    violations = {
        "null_rows": ~all_finite(numeric_columns) | expr(f"{RATIO_DIVISOR} = 0"),
        "range_rows": expr(
            "wind_generation_mw < 0 OR capacidade_mw <= 0 OR target_fc NOT BETWEEN 0 AND 1"
        ),
        "target_rows": expr("capacidade_mw > 0") & (target_error > TOLERANCE),
        "uncovered_rows": isnull("known_mw"),
        "capacity_rows": expr(f"abs(capacidade_mw - known_mw) > {TOLERANCE}"),
    }
    violation_aggs = {
        name: (F.sum, when(condition, 1).otherwise(0))
        for name, condition in violations.items()
    }
    return with_capacity(sanitized_df, steps, "known_mw"), violation_aggs


def audit_gold_table(df: DataFrame, steps: StepFunction) -> DataFrame:
    """Report each state's date range, gaps, seven violation counts and whether all seven are 0."""
    rows, violation_aggs = _prepare_row_checks(df, steps)
    target = col("target_fc")
    coverage = grid_coverage(
        rows,
        ["state"],
        target_fc_min=(F.min, target),
        target_fc_max=(F.max, target),
        **violation_aggs,
    )
    return _with_unordered_count(coverage, df, ["state"]).selectExpr(
        "state",
        "row_count",
        "start_date",
        "end_date",
        "target_fc_min",
        "target_fc_max",
        "missing_hours",
        "gap_count",
        *VIOLATION_COLUMNS,
        f"{' + '.join(VIOLATION_COLUMNS)} = 0 AS passed",
    )


def require_passed_audit(df: DataFrame, steps: StepFunction) -> None:
    """Raise if Gold rows fail the audit. They have no load order to check, and gaps are allowed."""
    rows, violation_aggs = _prepare_row_checks(df, steps)
    count_columns = ["duplicate_rows", *violation_aggs]
    bitmaps = build_presence_bitmaps(
        rows, ["state"], since=(F.min, col("date")), **violation_aggs
    )
    failed = bitmaps.filter(f"{' + '.join(count_columns)} > 0").select(
        "state", "since", *count_columns
    )
    require_no_violations(failed, "The rows fail their audit.")


def describe_months(history: DataFrame) -> DataFrame:
    """Return the date range and window status for each state and local month."""
    months = describe_series(
        history.withColumn("month", local_month("date")), ["state", "month"]
    )
    return months.select(
        "state",
        format_month("month").alias("local_month"),
        "row_count",
        "start_date",
        "end_date",
        "missing_hours",
        window_status().alias("window_status"),
    )


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each state's ordering, duplicates, gaps, nulls, ranges, target and as-of capacity.

    Raises if the history is empty or is missing a required column.
    """
    snapshot = load_snapshot(spark, table_path(data_dir, "hourly_history"))
    return audit_gold_table(snapshot.rows, read_capacity_steps(spark, data_dir))


def history_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather and generation range violations per state and column."""
    ranges = {**WEATHER_RANGES, "wind_generation_mw": GENERATION_RANGE}
    return count_violations(read_history(spark, data_dir), ["state"], ranges, "row_id")


def gap_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive missing hours in each state's history."""
    return find_gaps(read_history(spark, data_dir), ["state"])


def window_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each state and local month as a complete, partial or invalid monitoring window."""
    return describe_months(read_history(spark, data_dir))
