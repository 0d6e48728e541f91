"""Correlations and hypothesis tests on each state's hourly observations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from galeworks.functions import alias_all
from galeworks.functions.statistics import chi_squared_tail, pearson
from galeworks.operators.ordered import with_mid_ranks, value_block, with_running_totals
from galeworks.operators.unit_root import augmented_dickey_fuller
from galeworks.plans.columns import HOUR_KEY
from galeworks.plans.gold.history import read_observed_hours
from galeworks.runtime import materialize

SPEED = "wind_speed_100m"
GENERATION = "wind_generation_mw"
CORRELATION_COLUMNS = ("temperature_2m", "wind_direction_100m", SPEED, GENERATION)
SIGNIFICANCE_LEVEL = 0.05
TIE_DECIMALS = 13
QUARTERS = range(1, 5)


def correlate_columns(observed: DataFrame) -> DataFrame:
    """Compute Pearson correlations per state and column pair; rank pairs involving generation."""
    pairs = [
        struct(
            *alias_all(column_a=lit(a), column_b=lit(b)),
            *alias_all(row_count="count(*)", pearson=pearson(a, b)),
        )
        for a, b in combinations(CORRELATION_COLUMNS, 2)
    ]
    matrix = observed.groupBy("state").agg(array(*pairs).alias("pairs"))
    is_ranked = expr(f"column_b = '{GENERATION}' AND pearson IS NOT NULL")
    rank_window = Window.partitionBy("state").orderBy(
        is_ranked.desc(), F.round("pearson", TIE_DECIMALS).desc(), "column_a"
    )
    return matrix.select("state", inline("pairs")).withColumn(
        "target_rank", when(is_ranked, row_number().over(rank_window))
    )


def correlate_ranks(
    observed: DataFrame, first: str = SPEED, second: str = GENERATION
) -> DataFrame:
    """Compute the Pearson and Spearman correlations of two columns per state.

    Rows are pre-aggregated to counts of distinct pairs, so a skewed value such as zero
    generation is never sorted or joined row by row. Both columns are ranked in one pass.
    """
    pairs = materialize(
        observed.groupBy("state", first, second).agg(count("*").alias("n"))
    )
    values = pairs.unpivot(["state", "n"], [first, second], "name", "value")
    value_counts = materialize(
        values.groupBy("state", "name", "value").agg(F.sum("n").alias("n"))
    )
    totals = with_running_totals(
        value_counts,
        ["state", "name"],
        ["value"],
        value_block("value"),
        rows="n",
        total="n * value",
    )
    deviations = (
        "value - total_all / rows_all AS pearson, rows - (n + rows_all) / 2 AS spearman"
    )
    centred = materialize(
        totals.selectExpr("state", "name", "value", f"struct({deviations}) off")
    )
    for name, alias in ((first, "a"), (second, "b")):
        column_deviations = (
            centred.filter(col("name") == name).drop("name").toDF("state", name, alias)
        )
        pairs = pairs.join(column_deviations, ["state", name])

    def correlation_expr(method: str) -> str:
        sum_ab, sum_aa, sum_bb = (
            f"sum(n * {x}.{method} * {y}.{method})" for x, y in ("ab", "aa", "bb")
        )
        ratio = f"try_divide({sum_ab}, sqrt({sum_aa}) * sqrt({sum_bb}))"
        both_vary = f"min({first}) < max({first}) AND min({second}) < max({second})"
        return (
            f"CASE WHEN {both_vary} THEN signum({ratio}) * least(abs({ratio}), 1) END"
        )

    correlations = {
        method: correlation_expr(method) for method in ("pearson", "spearman")
    }
    return pairs.groupBy("state").agg(*alias_all(row_count="sum(n)", **correlations))


def kruskal_wallis(observed: DataFrame) -> DataFrame:
    """Run a tie-corrected Kruskal-Wallis test of generation across calendar quarters per state."""
    counts = observed.groupBy("state", GENERATION).agg(
        *alias_all(
            ties="count(*)",
            **{f"in_{q}": f"count_if(quarter(date) = {q})" for q in QUARTERS},
        )
    )
    total = "double(sum(ties))"
    between_group_ss = " + ".join(
        f"coalesce(sum(in_{q}) * pow(try_divide(sum(in_{q} * mid_rank), sum(in_{q})) "
        f"- ({total} + 1) / 2, 2), 0)"
        for q in QUARTERS
    )
    total_ss = f"(pow({total}, 3) - sum(pow(ties, 3))) / 12"
    results = (
        with_mid_ranks(materialize(counts), ["state"], GENERATION, "ties")
        .groupBy("state")
        .agg(
            *alias_all(
                row_count="sum(ties)",
                quarter_count=" + ".join(f"int(sum(in_{q}) > 0)" for q in QUARTERS),
                h_statistic=f"try_divide(({total} - 1) * ({between_group_ss}), {total_ss})",
            )
        )
        .filter("quarter_count > 1 AND h_statistic IS NOT NULL")
        .withColumn("p_value", chi_squared_tail("h_statistic", "quarter_count - 1"))
    )
    return results.withColumn("significant", col("p_value") < SIGNIFICANCE_LEVEL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's pairwise Pearson correlations of the weather and generation columns."""
    return correlate_columns(read_observed_hours(spark, data_dir))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson and Spearman correlations of wind speed and generation per state."""
    return correlate_ranks(read_observed_hours(spark, data_dir))


def quarter_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each state's generation differs across calendar quarters."""
    return kruskal_wallis(read_observed_hours(spark, data_dir))


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each state's generation series."""
    series = materialize(
        read_observed_hours(spark, data_dir).select(*HOUR_KEY, GENERATION)
    )
    return augmented_dickey_fuller(series, ["state"], "date", GENERATION).drop(
        "p_value"
    )
