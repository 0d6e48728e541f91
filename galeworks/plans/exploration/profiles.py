"""Summary statistics of the hourly history for standard exploratory plots.

Hours, months, quarters and years are derived from the UTC timestamp.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    floor,
    hour,
    lit,
    row_number,
    sequence,
    year,
)

from galeworks.functions import alias_all
from galeworks.functions.numbers import finite_or_null
from galeworks.functions.statistics import sample_deviation, sorted_quantile
from galeworks.operators.quantiles import exact_quantiles
from galeworks.operators.sampling import repeatable_sample
from galeworks.plans.columns import HOUR_KEY, MEASUREMENT_COLUMNS
from galeworks.plans.defaults import SEED
from galeworks.plans.gold.features import read_labelled
from galeworks.plans.gold.history import (
    clean_history,
    read_history,
    read_observed_hours,
)
from galeworks.runtime import broadcast_if_small, materialize, repartition_for_compute

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
IS_WINDY_SEASON = "month(date) BETWEEN 8 AND 11"
FENCE_WIDTH, FENCE_TOLERANCE = 1.5, 1e-9
DENSITY_POINTS = 100
POWER_CURVE_SAMPLE_SIZE = 2000


def profile_columns(history: DataFrame) -> DataFrame:
    """Compute the date range, missing count, moments and exact quartiles per state and column."""
    keys = ["state", "column_name"]
    values = history.select(
        *HOUR_KEY, *[finite_or_null(name).alias(name) for name in MEASUREMENT_COLUMNS]
    ).unpivot(HOUR_KEY, MEASUREMENT_COLUMNS, "column_name", "value")
    stats = values.groupBy(*keys).agg(
        *alias_all(
            start_date="min(date)",
            end_date="max(date)",
            value_count="count(value)",
            missing_count="count(*) - count(value)",
            mean_value="avg(value)",
            std_value=sample_deviation("value"),
            min_value="min(value)",
            max_value="max(value)",
        )
    )
    profile = stats.join(
        exact_quantiles(values, keys, "value", QUARTILES), keys, "left"
    )
    return profile.select(*stats.drop("max_value").columns, *QUARTILES, "max_value")


def profile_hours(observed: DataFrame) -> DataFrame:
    """Compute mean wind speed and generation per state and hour of day, ranked by generation."""
    hourly_stats = observed.groupBy("state", hour("date").alias("utc_hour")).agg(
        *alias_all(
            row_count="count(*)",
            mean_wind_speed="avg(wind_speed_100m)",
            mean_generation_mw="avg(wind_generation_mw)",
        )
    )
    rounded_mean = F.round("mean_generation_mw", 6)
    rank_window = Window.partitionBy("state").orderBy(rounded_mean.desc(), "utc_hour")
    return hourly_stats.withColumn("generation_rank", row_number().over(rank_window))


def pivot_quarters(observed: DataFrame) -> DataFrame:
    """Pivot generation's mean and sample standard deviation by quarter, per state and year."""
    quarter_exprs = {
        f"q{n}": f"if(quarter(date) = {n}, wind_generation_mw, NULL)"
        for n in range(1, 5)
    }
    return observed.groupBy("state", year("date").alias("utc_year")).agg(
        *alias_all(
            **{
                f"mean_{quarter}": f"avg({value})"
                for quarter, value in quarter_exprs.items()
            }
        ),
        *alias_all(
            **{
                f"std_{quarter}": sample_deviation(value)
                for quarter, value in quarter_exprs.items()
            }
        ),
    )


def profile_months(observed: DataFrame) -> DataFrame:
    """Compute mean generation per state, year and month."""
    return observed.groupBy(
        "state", *alias_all(utc_year="year(date)", utc_month="month(date)")
    ).agg(
        *alias_all(
            row_count="count(*)",
            mean_generation_mw="avg(wind_generation_mw)",
            windy_season=f"bool_or({IS_WINDY_SEASON})",
        )
    )


def compute_quarterly_boxplots(observed: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of generation per state and quarter.

    Cleaned data has one row per hour, so each quarter's sorted array holds at most 2,208 values.
    """
    quarters = observed.groupBy(
        "state", *alias_all(year="year(date)", quarter="quarter(date)")
    ).agg(*alias_all(ordered="sort_array(collect_list(wind_generation_mw))"))
    margin = f"{FENCE_WIDTH} * (p75 - p25) + {FENCE_TOLERANCE}"
    inliers = f"filter(ordered, value -> value >= p25 - ({margin}) AND value <= p75 + {margin})"
    return (
        quarters.withColumns(
            {name: sorted_quantile("ordered", q) for name, q in QUARTILES.items()}
        )
        .withColumn("inside", expr(inliers))
        .selectExpr(
            "state",
            "format_string('%04d-Q%d', year, quarter) AS year_quarter",
            "bigint(size(ordered)) AS row_count",
            *QUARTILES,
            "array_min(inside) AS whisker_low",
            "array_max(inside) AS whisker_high",
            "bigint(size(ordered) - size(inside)) AS outlier_count",
        )
    )


def estimate_wind_density(
    hourly_df: DataFrame, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate the Gaussian kernel density of wind speed per state and season using Scott's rule.

    Rows are pre-aggregated by speed, so the kernel runs once per distinct speed and grid point.
    """
    keys = ["state", "season"]
    season = f"if({IS_WINDY_SEASON}, 'windy', 'other')"
    by_speed = hourly_df.groupBy(
        "state", *alias_all(season=season, speed="wind_speed_100m")
    )
    speed_counts = materialize(by_speed.count())
    speed_stats = speed_counts.groupBy(*keys).agg(
        *alias_all(
            total="sum(count)",
            mean="sum(speed * count) / sum(count)",
            slowest="min(speed)",
            fastest="max(speed)",
        )
    )
    stddev = "sqrt(sum(count * pow(speed - mean, 2)) / (total - 1))"
    grids = (
        speed_counts.join(
            broadcast_if_small(speed_stats.filter("slowest < fastest")), keys
        )
        .groupBy(*keys, "total", "slowest", "fastest")
        .agg(*alias_all(bandwidth=f"{stddev} * pow(total, -0.2)"))
        .selectExpr(
            *keys,
            "total",
            "bandwidth",
            "slowest - 2 * bandwidth AS origin",
            f"(fastest - slowest + 4 * bandwidth) / {num_points - 1} AS step",
        )
    )
    grid_point = "origin + point_no * step"
    distance = f"(({grid_point} - speed) / bandwidth)"
    kernel = f"exp(-{distance} * {distance} / 2) / (bandwidth * sqrt(2 * pi()))"
    return (
        repartition_for_compute(
            speed_counts.join(broadcast_if_small(grids), keys), [*keys, floor("speed")]
        )
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .groupBy(*keys, "point_no")
        .agg(
            *alias_all(
                bandwidth="max(bandwidth)",
                wind_speed=f"max({grid_point})",
                density=f"sum(count / total * {kernel})",
            )
        )
    )


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each state's raw history, including duplicates and out-of-range values."""
    return profile_columns(read_history(spark, data_dir))


def hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's mean wind speed and generation by hour of day, ranked by generation."""
    return profile_hours(read_observed_hours(spark, data_dir))


def quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of generation by state, year and quarter."""
    return pivot_quarters(read_observed_hours(spark, data_dir))


def monthly_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean generation curve for each state and year."""
    return profile_months(read_observed_hours(spark, data_dir))


def quarter_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of hourly generation for each state and quarter."""
    return compute_quarterly_boxplots(read_observed_hours(spark, data_dir))


def season_wind_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of wind speed in and out of the windy season."""
    return estimate_wind_density(clean_history(read_history(spark, data_dir)))


def power_curve_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = POWER_CURVE_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible random sample of labelled rows to plot the empirical power curve."""
    points = read_labelled(spark, data_dir).select(
        *HOUR_KEY, "wind_speed_100m", "wind_generation_mw", "target_fc"
    )
    return repeatable_sample(points, HOUR_KEY, size, seed)
