"""Deduplicate and validate the stored history to get one row per state and hour.

Deduplication keeps the first load of each hour, even if it is invalid, so results computed
from it stay reproducible after later loads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from galeworks.functions import first_matching_label, alias_all
from galeworks.functions.clock import is_full_hour
from galeworks.functions.numbers import finite_or_null
from galeworks.operators.dedupe import keep_first
from galeworks.operators.rules import all_in_range, require_columns
from galeworks.plans.columns import (
    HOUR_KEY,
    MEASUREMENT_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_RANGES,
)
from galeworks.runtime import (
    BROADCAST_HASH_LIMIT,
    run_concurrently,
    broadcast_if_small,
    materialize,
    new_run_folder,
)
from galeworks.sources.landed import read_table
from galeworks.sources.stored import publish, state_day_hash

LOAD_COLUMNS = [
    *HOUR_KEY,
    "row_id",
    *WEATHER_COLUMNS,
    "wind_generation_mw",
    "capacidade_mw",
]
COMPARED_ROWS_PER_TASK = 250_000
HAS_CAPACITY = "capacidade_mw > 0 AND capacidade_mw < double('inf')"
HAS_GENERATION = "wind_generation_mw >= 0 AND wind_generation_mw < double('inf')"


def first_loads(history: DataFrame) -> DataFrame:
    """Deduplicate by state and date, keeping the row with the lowest ``row_id``."""
    require_columns(history, LOAD_COLUMNS)
    return keep_first(history.select(*LOAD_COLUMNS), HOUR_KEY, "row_id")


def with_valid_truth(hourly_df: DataFrame) -> DataFrame:
    """Add ``truth_valid`` and null out invalid ground truth values. Zero generation is valid."""
    is_valid = f"({HAS_CAPACITY} AND {HAS_GENERATION}) IS TRUE"
    return hourly_df.withColumns(
        {
            "wind_generation_mw": expr(f"if({is_valid}, wind_generation_mw, NULL)"),
            "capacidade_mw": expr(f"if({HAS_CAPACITY}, capacidade_mw, NULL)"),
            "truth_valid": expr(is_valid),
        }
    )


def filter_valid_hours(df: DataFrame) -> DataFrame:
    """Keep rows that are aligned to the hour and have in-range weather values."""
    return with_valid_truth(
        df.filter(is_full_hour("date") & all_in_range(WEATHER_RANGES))
    )


def clean_history(history: DataFrame) -> DataFrame:
    """Return one valid row per state and hour. Deduplication is skipped without ``row_id``."""
    return filter_valid_hours(
        first_loads(history) if "row_id" in history.columns else history
    )


def clean_and_quarantine(history: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the clean rows, and quarantine rejected rows with a reason."""
    require_columns(history, LOAD_COLUMNS)
    deduped_df = materialize(keep_first(history, HOUR_KEY, "row_id", loads=count("*")))

    def get_rejected_rows() -> DataFrame:
        reason = first_matching_label(
            OFF_GRID=~is_full_hour("date"), BAD_WEATHER=~all_in_range(WEATHER_RANGES)
        )
        invalid_df = deduped_df.select(*history.columns, reason.alias("reason")).filter(
            "reason IS NOT NULL"
        )
        duplicate_keys = deduped_df.filter("loads > 1").selectExpr(
            *HOUR_KEY, "row_id AS first_row_id"
        )
        duplicates_df = history.join(
            broadcast_if_small(duplicate_keys), HOUR_KEY
        ).filter("row_id > first_row_id")
        return invalid_df.unionByName(
            duplicates_df.selectExpr(*history.columns, "'REPEATED_LOAD' AS reason")
        )

    clean_df, _ = run_concurrently(
        history.sparkSession,
        lambda: publish(
            filter_valid_hours(deduped_df.select(*LOAD_COLUMNS)),
            f"{output_dir}/history",
        ),
        lambda: publish(get_rejected_rows(), f"{output_dir}/quarantine/history"),
    )
    return clean_df


def _filter_days_with_duplicates(history: DataFrame) -> DataFrame:
    """Keep state-days with more rows than distinct hours, repartitioned to bound task size.

    Every duplicated hour falls on such a day. This prefilter needs only two aggregates per day,
    whereas the full comparison needs two copies of every hourly row.
    """
    count_aggs = alias_all(
        loads="count(*)", hours="bit_count(bit_or(shiftleft(1, hour(date))))"
    )
    daily_counts = history.groupBy(state_day_hash().alias("_day")).agg(*count_aggs)
    duplicate_days = materialize(daily_counts.filter("loads > zeroifnull(hours)"))
    num_partitions = (
        duplicate_days.agg(F.sum("loads")).first()[0] or 0
    ) // COMPARED_ROWS_PER_TASK + 1
    day_keys = broadcast_if_small(duplicate_days.select("_day"), BROADCAST_HASH_LIMIT)
    candidates_df = history.join(day_keys, state_day_hash() == col("_day"), "left_semi")
    return candidates_df.repartition(num_partitions, "row_id")


def compare_loads(history: DataFrame) -> DataFrame:
    """Return one row per state, hour and column that differs between the first and latest load."""
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            finite_or_null(f"min_by({name}, row_id)").alias("old_value"),
            finite_or_null(f"max_by({name}, row_id)").alias("new_value"),
        )
        for name in MEASUREMENT_COLUMNS
    ]
    compared_df = (
        _filter_days_with_duplicates(history)
        .groupBy(*HOUR_KEY)
        .agg(
            *alias_all(
                first_row_id="min(row_id)",
                last_row_id="max(row_id)",
                compared=array(*comparisons),
            )
        )
    )
    return (
        compared_df.filter("first_row_id < last_row_id")
        .select("*", inline("compared"))
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            *HOUR_KEY,
            "column_name",
            "first_row_id",
            "last_row_id",
            "old_value",
            "new_value",
        )
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw hourly history from ``data_dir``."""
    return read_table(spark, data_dir, "hourly_history")


def read_observed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the history in ``data_dir``, keeping rows with valid ground truth."""
    return clean_history(read_history(spark, data_dir)).filter("truth_valid")


def history_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated row per state and hour, taken from its first load."""
    return clean_and_quarantine(
        read_history(spark, data_dir), new_run_folder(spark, "history")
    )


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that differs between the first and latest load of an hour."""
    return compare_loads(read_history(spark, data_dir))
