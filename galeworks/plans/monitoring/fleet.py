"""Monthly distributions across all states, computed from mergeable quantile sketches.

A month of fleet-wide data is unbounded in size, so the results are approximate, with a stated
rank error. The sketches are built in a single pass, and only the sketches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit

from galeworks.functions import alias_all
from galeworks.functions.clock import Month, local_month, format_month
from galeworks.functions.numbers import round_to
from galeworks.operators.two_sample import distribution_steps
from galeworks.plans.columns import FEATURE_COLUMNS
from galeworks.plans.defaults import OOT_MONTH
from galeworks.plans.gold.features import read_features
from galeworks.plans.monitoring.drift import LINEAR_WEATHER, PERCENTILES, TIE_DECIMALS
from galeworks.runtime import materialize, repartition_for_compute

QUANTILE_ACCURACY = 4000
DRIFT_ACCURACY, DRIFT_POINTS = 1000, 400


def approx_monthly_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Return ``value_count`` and quantile ``estimates`` per local month and column.

    The rank error of each estimate is at most ``value_count / accuracy``.
    """
    probabilities_sql = (
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    sketches_sql = ", ".join(
        f"('{name}', count({name}), percentile_approx({name}, {probabilities_sql}, {accuracy}))"
        for name in columns
    )
    return (
        df.groupBy(local_month("date").alias("month"))
        .agg(*alias_all(sketches=f"array({sketches_sql})"))
        .select(
            format_month("month").alias("local_month"),
            inline("sketches").alias("column_name", "value_count", "estimates"),
        )
        .filter("value_count > 0")
    )


def compute_monthly_percentiles(df: DataFrame) -> DataFrame:
    """Estimate five monthly percentiles of weather and capacity factor, within 0.1% rank error."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    sketches = approx_monthly_quantiles(
        df, [*LINEAR_WEATHER, "target_fc"], probabilities, QUANTILE_ACCURACY
    )
    percentile_estimates = inline(arrays_zip(lit(list(PERCENTILES)), "estimates"))
    return sketches.select(
        "*", percentile_estimates.alias("percentile_no", "estimate")
    ).select("local_month", "column_name", "percentile_no", "value_count", "estimate")


def compute_monthly_drift(df: DataFrame, reference: Month) -> DataFrame:
    """Estimate each month's Kolmogorov-Smirnov distance from the reference month, within 0.01.

    Each month is approximated by 400 evenly spaced quantiles. The resulting CDF error is at
    most 1/800 plus the sketch's 1/1000, so the error in the distance is below 0.005.
    """
    rounded = df.withColumns(
        {name: round_to(name, TIE_DECIMALS) for name in FEATURE_COLUMNS}
    )
    probabilities = [(i + 0.5) / DRIFT_POINTS for i in range(DRIFT_POINTS)]
    sketches = materialize(
        approx_monthly_quantiles(
            rounded, FEATURE_COLUMNS, probabilities, DRIFT_ACCURACY
        )
    )
    is_reference = col("local_month") == str(reference)
    baseline = sketches.filter(is_reference).selectExpr(
        "column_name", "value_count AS baseline_count", "estimates AS baseline"
    )
    keys = ["local_month", "column_name", "baseline_count", "value_count"]
    samples = (
        repartition_for_compute(
            sketches.filter(~is_reference).join(baseline, "column_name"), keys
        )
        .selectExpr(
            *keys,
            "stack(2, true, baseline, false, estimates) AS (is_reference, points)",
        )
        .selectExpr(*keys, "is_reference", "explode(points) AS value")
    )
    return (
        distribution_steps(samples, keys)
        .groupBy(*keys)
        .agg(F.max(F.abs("share_gap")))
        .toDF("local_month", "feature", "reference_rows", "month_rows", "statistic")
    )


def approx_fleet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of weather and capacity factor across all states."""
    return compute_monthly_percentiles(read_features(spark, data_dir))


def approx_fleet_drift(
    spark: SparkSession, data_dir: str, reference: Month = OOT_MONTH
) -> DataFrame:
    """Estimate each month's feature drift from the reference month across all states."""
    return compute_monthly_drift(read_features(spark, data_dir), reference)
