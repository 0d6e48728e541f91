"""Installed capacity per state, from a manually maintained file of trade bulletin figures.

Capacity is a point-in-time step function: each value applies from its publication time until
the next value is published. It is never interpolated or backfilled, since that would leak
future information into the target.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, desc, expr, lit, posexplode

from galeworks.functions import first_matching_label, alias_all
from galeworks.functions.numbers import finite_or_null
from galeworks.functions.text import matches
from galeworks.operators.asof import StepFunction
from galeworks.operators.dedupe import keep_first
from galeworks.operators.ordered import time_block, with_lag
from galeworks.operators.rules import all_of, require_rows
from galeworks.plans.columns import HOUR_KEY
from galeworks.plans.ingest.weather import weather_hours
from galeworks.runtime import materialize, new_run_folder
from galeworks.sources.csv_files import read_csv, write_csv
from galeworks.sources.landed import SCHEMAS, read_table
from galeworks.sources.stored import publish

# Allowed values for a checkpoint line's source and date_basis columns.
CHECKPOINT_SOURCE = "WIND_BULLETIN"
DATE_BASES = ("explicit_source_reference", "publication_date_proxy")

UNIQUE_PER_STATE = ("edition", "reference_date", "available_from")
STEP_COLUMNS = ["state", "line_id", "edition", "available_from", "capacity_mw"]


def _line_validation_error(lines: DataFrame) -> Column:
    """Return a line's row-level validation error code, or null if it passes all checks."""
    has_valid_values = all_of(
        [
            col("edition") >= 1,
            expr("capacity_mw > 0 AND capacity_mw < double('inf')"),
            col("source") == CHECKPOINT_SOURCE,
            matches("reported_reference_period", r"\d{4}-\d\d"),
            col("date_basis").isin(*DATE_BASES),
            col("source_url").startswith("https://"),
        ]
    )
    return first_matching_label(
        NULL_FIELD=" OR ".join(f"`{name}` IS NULL" for name in lines.columns),
        BAD_VALUE=~has_valid_values,
        BAD_DATES="reference_date > available_from OR available_from != publication_date",
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Keep valid lines that are their state's first occurrence of every ``UNIQUE_PER_STATE`` key."""
    valid_df = lines.filter(_line_validation_error(lines).isNull()).select(
        *STEP_COLUMNS, "reference_date"
    )
    exploded_keys = valid_df.select(
        "*", posexplode(array(*[col(name).cast("string") for name in UNIQUE_PER_STATE]))
    )
    key_counts = (
        keep_first(exploded_keys, ["state", "pos", "col"], "line_id")
        .groupBy(*valid_df.columns)
        .count()
    )
    return key_counts.filter(col("count") == len(UNIQUE_PER_STATE)).drop("count")


def build_validity_intervals(lines: DataFrame) -> DataFrame:
    """Return the valid lines with ``available_until``, which is null for each state's latest line."""
    return with_lag(
        valid_lines(lines).select(*STEP_COLUMNS),
        keys=["state"],
        order=desc("available_from"),
        block=time_block("available_from", "year"),
        value="available_from",
        name="available_until",
    )


def _to_step_function(intervals: DataFrame) -> StepFunction:
    steps = intervals.select(*STEP_COLUMNS, "available_until")
    return StepFunction(steps, ["state"], "available_from", "available_until")


def build_capacity_steps(lines: DataFrame) -> StepFunction:
    """Build each state's capacity step function from the valid lines."""
    return _to_step_function(build_validity_intervals(lines))


def build_steps_from_validated(validated_df: DataFrame) -> StepFunction:
    """Build the capacity step function from the output of ``validate_checkpoint_lines``."""
    return _to_step_function(validated_df.filter("status = 'VALID'"))


def read_capacity_steps(spark: SparkSession, data_dir: str) -> StepFunction:
    """Read the checkpoint table in ``data_dir`` as a capacity step function."""
    return build_capacity_steps(read_table(spark, data_dir, "capacity_checkpoints"))


def with_capacity(
    hourly_df: DataFrame, steps: StepFunction, output_col: str = "capacidade_mw"
) -> DataFrame:
    """Set ``output_col`` to the capacity as of each row's date; null before the first checkpoint."""
    other_columns = [column for column in hourly_df.columns if column != output_col]
    return steps.join(hourly_df, "date").select(
        *other_columns, col("capacity_mw").alias(output_col)
    )


def find_uncovered_ranges(hourly_df: DataFrame) -> DataFrame:
    """Return the count and time range of rows with null capacity for each state."""
    return (
        hourly_df.filter("capacidade_mw IS NULL")
        .groupBy("state")
        .agg(
            *alias_all(
                uncovered_rows="count(*)", first_hour="min(date)", last_hour="max(date)"
            )
        )
    )


def validate_checkpoint_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` to every line and ``available_until`` to valid lines."""
    valid_df = build_validity_intervals(lines).selectExpr(
        "line_id", "available_until", "'VALID' AS status"
    )
    status = coalesce(_line_validation_error(lines), "status", lit("REPEATED"))
    return lines.join(valid_df, "line_id", "left").withColumn("status", status)


def load_checkpoint_file(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Read and validate a checkpoint CSV file, quarantining invalid lines."""
    validated_df = materialize(
        validate_checkpoint_lines(
            read_csv(spark, path, SCHEMAS["capacity_checkpoints"])
        )
    )
    publish(
        validated_df.filter("status != 'VALID'"), f"{output_dir}/quarantine/checkpoints"
    )
    require_rows(
        validated_df.filter("status = 'VALID'"),
        f"No line of {path} is a valid checkpoint.",
    )
    return validated_df


def read_checkpoint_file(spark: SparkSession, path: str) -> StepFunction:
    """Read a checkpoint CSV file as a capacity step function."""
    return build_steps_from_validated(
        load_checkpoint_file(spark, path, new_run_folder(spark, "checkpoints"))
    )


def checkpoint_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkpoint line's validation status and validity interval.

    The raw lines are round-tripped through CSV, the format in which they are manually maintained.
    """
    output_dir = new_run_folder(spark, "checkpoints")
    path = write_csv(
        read_table(spark, data_dir, "capacity_checkpoints"), f"{output_dir}/lines.csv"
    )
    return load_checkpoint_file(spark, path, output_dir).select(
        "line_id",
        "state",
        "available_from",
        "available_until",
        finite_or_null("capacity_mw").alias("capacity_mw"),
        "status",
    )


def attach_known_capacity(
    hourly_df: DataFrame, steps: StepFunction, output_dir: str
) -> DataFrame:
    """As-of join each hour to its checkpoint, and write a per-state report of unmatched hours."""
    joined_df = materialize(
        steps.join(hourly_df, "date").selectExpr(
            *hourly_df.columns,
            "edition",
            "available_from",
            "capacity_mw AS capacidade_mw",
            "capacity_mw IS NOT NULL AS covered",
        )
    )
    publish(find_uncovered_ranges(joined_df), f"{output_dir}/reports/uncovered_hours")
    return joined_df


def capacity_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every weather hour with the installed capacity known as of that time."""
    hourly_df = weather_hours(read_table(spark, data_dir, "weather_responses")).select(
        *HOUR_KEY
    )
    steps = read_capacity_steps(spark, data_dir)
    return attach_known_capacity(hourly_df, steps, new_run_folder(spark, "capacity"))
