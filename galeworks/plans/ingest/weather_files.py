"""Ingest weather CSV files from the lake's landing zone with strict schema validation.

Each file has its own column order and may be malformed in a different way, so files are split
into lines and validated individually instead of being read as one CSV dataset.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    concat,
    count_if,
    expr,
    lit,
    size,
    sort_array,
    when,
)

from galeworks.functions import alias_all
from galeworks.functions.clock import ISO_DATETIME_PATTERN, parse_timestamp
from galeworks.functions.numbers import parse_decimal
from galeworks.operators.rules import all_in_range
from galeworks.plans.columns import WEATHER_COLUMNS, WEATHER_RANGES
from galeworks.plans.lake.objects import csv_field, explode_csv_lines, filter_lake_files
from galeworks.runtime import run_concurrently, broadcast_if_small, new_run_folder
from galeworks.sources.landed import read_table
from galeworks.sources.stored import publish

LANDING_PREFIX = "landing/weather/"
FILE_COLUMNS = ["date", *WEATHER_COLUMNS]


def parse_weather_lines(files: DataFrame) -> DataFrame:
    """Parse each CSV line into the four typed columns; unparseable values become null."""
    return explode_csv_lines(files).withColumns(
        {
            "date": parse_timestamp(csv_field("date"), f"{ISO_DATETIME_PATTERN}Z"),
            **{name: parse_decimal(csv_field(name)) for name in WEATHER_COLUMNS},
        }
    )


def validate_weather_files(files: DataFrame) -> DataFrame:
    """Return each file's missing and unknown columns, bad row count and ``accepted`` flag."""
    is_valid = expr("size(fields) = size(header) AND date IS NOT NULL") & all_in_range(
        WEATHER_RANGES
    )
    row_counts = (
        parse_weather_lines(files)
        .groupBy("object_key", "header")
        .agg(*alias_all(data_rows="count(fields)", good_rows=count_if(is_valid)))
    )
    required = lit(FILE_COLUMNS)
    duplicates = F.filter(
        "header", lambda name, index: array_position("header", name) <= index
    )
    unknown = concat(array_except("header", required), duplicates)
    missing = array_except(required, "header")

    def format_names(names: Column) -> Column:
        return array_join(sort_array(array_distinct(names)), ",")

    bad_rows = when(size(missing) + size(unknown) == 0, expr("data_rows - good_rows"))
    return row_counts.select(
        "object_key",
        *alias_all(
            missing_columns=format_names(missing),
            unknown_columns=format_names(unknown),
            data_rows="data_rows",
            bad_rows=bad_rows,
            accepted=bad_rows.eqNullSafe(0),
        ),
    )


def ingest_weather_files(objects: DataFrame, output_dir: str) -> DataFrame:
    """Publish accepted files' rows, quarantine rejected files and return the validation results."""
    files = filter_lake_files(objects, LANDING_PREFIX, ".csv").select(
        "object_key", "content"
    )
    validation_results = broadcast_if_small(validate_weather_files(files))
    validated_files = files.join(validation_results, "object_key")
    rows = parse_weather_lines(validated_files.filter("accepted")).select(
        "object_key", *FILE_COLUMNS
    )
    run_concurrently(
        objects.sparkSession,
        lambda: publish(rows, f"{output_dir}/weather"),
        lambda: publish(
            validated_files.filter("NOT accepted"), f"{output_dir}/quarantine/files"
        ),
    )
    return validation_results


def weather_file_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed weather file has exactly the expected columns and valid values."""
    objects = read_table(spark, data_dir, "lake_objects")
    return ingest_weather_files(objects, new_run_folder(spark, "weather-files"))
