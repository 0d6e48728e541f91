"""The nine model features and the capacity factor target, computed without lookahead.

Training, ingestion, scoring and monitoring all derive their features here.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, try_divide

from galeworks.functions import ColumnLike, as_column
from galeworks.functions.clock import Period
from galeworks.functions.numbers import clip_to_unit
from galeworks.operators.rolling import with_trailing_mean
from galeworks.operators.rules import require_columns
from galeworks.plans.columns import (
    FEATURE_COLUMNS,
    GOLD_COLUMNS,
    HOUR_KEY,
    WEATHER_COLUMNS,
)
from galeworks.plans.gold.history import clean_history, read_history, with_valid_truth
from galeworks.sources.landed import table_path

WIND_MEAN_WINDOW = timedelta(hours=3)
IS_LABELLED = "target_fc IS NOT NULL"

# Hour and month are derived from the UTC timestamp.
RATIO_DIVISOR = "(temperature_2m + 0.1D)"
ROW_FEATURES = {
    "wind_temp_ratio": f"try_divide(wind_speed_100m, {RATIO_DIVISOR})",
    "hour_sin": "sin(2 * pi() * hour(date) / 24)",
    "hour_cos": "cos(2 * pi() * hour(date) / 24)",
    "month_sin": "sin(2 * pi() * month(date) / 12)",
    "month_cos": "cos(2 * pi() * month(date) / 12)",
}


def capacity_factor(
    generation: ColumnLike = "wind_generation_mw",
    capacity: ColumnLike = "capacidade_mw",
) -> Column:
    """Return generation divided by capacity, clipped to [0, 1], or null if either is null."""
    return clip_to_unit(try_divide(as_column(generation), as_column(capacity)))


def with_rolling_wind_mean(
    hourly_df: DataFrame,
    keys: Sequence[str] = ("state",),
    count_name: str | None = None,
) -> DataFrame:
    """Add the trailing three-hour mean wind speed, partitioned by ``keys``."""
    speed_col = "wind_speed_100m"
    mean_col = "wind_speed_roll_mean_3h"
    return with_trailing_mean(
        hourly_df, keys, "date", speed_col, WIND_MEAN_WINDOW, mean_col, count_name
    )


def with_row_features(hourly_df: DataFrame) -> DataFrame:
    """Add the five features that depend only on the current row."""
    return hourly_df.withColumns(
        {name: expr(formula) for name, formula in ROW_FEATURES.items()}
    )


def build_gold_rows(hourly_df: DataFrame) -> DataFrame:
    """Derive the Gold columns from hourly weather, generation and capacity.

    The wind/temperature ratio is undefined at a temperature of -0.1. Those rows still contribute
    to the rolling wind mean, but are dropped from the output.
    """
    require_columns(
        hourly_df, [*HOUR_KEY, *WEATHER_COLUMNS, "wind_generation_mw", "capacidade_mw"]
    )
    features_df = with_row_features(with_rolling_wind_mean(hourly_df)).filter(
        f"{RATIO_DIVISOR} != 0"
    )
    return features_df.withColumn("target_fc", capacity_factor()).select(*GOLD_COLUMNS)


def prepare_features(df: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the Gold columns for any hourly table, optionally filtered to one period.

    If the table already has all nine features and capacity, they are reused, since its first rows
    may depend on hours that it no longer contains. Otherwise, the table is cleaned first. If
    ``period`` is given, only that period and a three-hour lookback are read.
    """
    if period:
        df = df.filter(period.with_lead_in(WIND_MEAN_WINDOW).contains("date"))
    if "wind_generation_mw" not in df.columns:
        df = df.withColumn("wind_generation_mw", lit(None).cast("double"))
    require_columns(df, [*HOUR_KEY, *WEATHER_COLUMNS, "capacidade_mw"])
    if set(FEATURE_COLUMNS) <= set(df.columns):
        gold_df = (
            with_valid_truth(df)
            .withColumn("target_fc", capacity_factor())
            .select(*GOLD_COLUMNS)
        )
    else:
        gold_df = build_gold_rows(clean_history(df))
    return gold_df.filter(period.contains("date")) if period else gold_df


def select_features(
    df: DataFrame,
    feature_order: Sequence[str] = tuple(FEATURE_COLUMNS),
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Select the ``passthrough`` columns, then the features in default or model-specific order."""
    require_columns(df, feature_order)
    return df.select(*passthrough, *feature_order)


def read_features(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the history in ``data_dir`` and return its Gold rows."""
    return prepare_features(read_history(spark, data_dir), period)


def read_labelled(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the rows of ``read_features`` that have a non-null target."""
    return read_features(spark, data_dir, period).filter(IS_LABELLED)


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine features and the target for the full hourly history.

    The schema is inferred from the files, so missing columns are reported by name and
    precomputed features are preserved.
    """
    return prepare_features(spark.read.parquet(table_path(data_dir, "hourly_history")))
