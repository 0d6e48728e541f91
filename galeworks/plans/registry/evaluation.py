"""Evaluation of registered models: holdout metrics, physical sanity checks and feature attribution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, array_position, avg, col, get, lit

from galeworks.functions import alias_all
from galeworks.functions.clock import Month
from galeworks.operators.least_squares import (
    linear_prediction,
    non_negative_blend,
    gram_sums,
)
from galeworks.operators.rules import require_no_violations
from galeworks.plans.columns import FEATURE_COLUMNS, HOUR_KEY
from galeworks.plans.defaults import OOT_MONTH
from galeworks.plans.gold.features import (
    read_features,
    read_labelled,
    with_row_features,
)
from galeworks.plans.measures import metric_columns
from galeworks.plans.registry.catalog import Catalog, get_latest_versions, score
from galeworks.runtime import broadcast_if_small, materialize, new_run_folder
from galeworks.sources.stored import publish

NUM_BLENDED_VERSIONS = 3
MAX_CALM_WIND_OUTPUT = 0.05
PROBE_HOUR = datetime(2026, 9, 24, 12)
PROBE_DIRECTION = 90

# Synthetic inputs for the behaviour checks, as (year, wind speed, temperature).
PROBES = {
    "calm": (2026, 0, 30),
    "weak": (2026, 5, 25),
    "strong": (2026, 15, 25),
    "this_year": (2026, 10, 25),
    "last_year": (2025, 10, 25),
}


def unscorable_versions(models_df: DataFrame) -> DataFrame:
    """Return the versions that require features no longer computed, listing those features."""
    missing_features = array_join("missing_features", ",").alias("missing_features")
    return models_df.filter("NOT scorable").select(
        "state", "version", "run_id", missing_features
    )


def evaluate_versions(
    df: DataFrame, models_df: DataFrame, output_dir: str
) -> DataFrame:
    """Evaluate each scorable version on its state's labelled rows and report unscorable versions."""
    publish(unscorable_versions(models_df), f"{output_dir}/reports/unscorable_versions")
    scored_df = score(
        df,
        broadcast_if_small(
            models_df.filter("scorable").select("state", "version", "model")
        ),
    )
    return scored_df.groupBy("state", "version").agg(
        *alias_all(oot_rows="count(*)"),
        *metric_columns("mae_mw", "nmae_pct", "mae_fc_pct", "r2"),
    )


def check_model_behaviour(models_df: DataFrame) -> DataFrame:
    """Score synthetic single-hour probes with each scorable version and sanity-check the predictions."""
    probe_values = ", ".join(
        f"('{name}', TIMESTAMP_NTZ '{PROBE_HOUR.replace(year=year)}', {speed}D, {temperature}D)"
        for name, (year, speed, temperature) in PROBES.items()
    )
    scorable_df = models_df.filter("scorable").select("state", "version", "model")
    probes_df = (
        scorable_df.select("state")
        .distinct()
        .selectExpr(
            "state",
            f"{PROBE_DIRECTION}D AS wind_direction_100m",
            f"inline(array({probe_values})) AS (probe, date, wind_speed_100m, temperature_2m)",
        )
        .withColumn("wind_speed_roll_mean_3h", col("wind_speed_100m"))
    )
    prediction_exprs = {
        name: f"max(predicted_fc) FILTER (WHERE probe = '{name}')" for name in PROBES
    }
    checks = alias_all(
        calm_fc=prediction_exprs["calm"],
        weak_fc=prediction_exprs["weak"],
        strong_fc=prediction_exprs["strong"],
        calm_ok=f"{prediction_exprs['calm']} <= {MAX_CALM_WIND_OUTPUT}",
        monotone_ok=f"{prediction_exprs['strong']} > {prediction_exprs['weak']}",
        year_ok=f"{prediction_exprs['this_year']} = {prediction_exprs['last_year']}",
    )
    results_df = (
        score(with_row_features(probes_df), scorable_df)
        .groupBy("state", "version")
        .agg(*checks)
    )
    return results_df.selectExpr("*", "calm_ok AND monotone_ok AND year_ok AS passed")


def compute_linear_contributions(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute per-feature contributions for each row using its state's linear model.

    A contribution is the feature's Shapley value: its weight times its deviation from the mean
    over the state's rows. ``base_fc`` is the prediction at those means. Tree-based models are
    rejected; their Shapley values are written by the training run.
    """
    require_no_violations(
        models_df.filter("weights IS NULL").select("state", "version"),
        "Only linear models are attributed here; see the explanations in an ensemble's run folder.",
    )
    means_df = df.groupBy("state").agg(
        *[avg(name).alias(name) for name in FEATURE_COLUMNS]
    )
    baseline_df = means_df.join(models_df, "state").select(
        "state",
        "feature_names",
        "weights",
        array(*FEATURE_COLUMNS).alias("means"),
        linear_prediction("model.coefficients", FEATURE_COLUMNS).alias("base_fc"),
    )
    feature_index = array_position(lit(FEATURE_COLUMNS), col("feature")).cast("int") - 1
    feature_weights_expr = (
        "inline(arrays_zip(feature_names, weights)) AS (feature, weight)"
    )
    terms_df = baseline_df.selectExpr("*", feature_weights_expr).select(
        "state",
        "feature",
        "weight",
        "base_fc",
        *alias_all(at=feature_index, mean=get("means", feature_index)),
    )
    return (
        df.select(*HOUR_KEY, array(*FEATURE_COLUMNS).alias("features"))
        .join(broadcast_if_small(terms_df), "state")
        .selectExpr(
            *HOUR_KEY,
            "feature",
            "features[at] AS feature_value",
            "weight * (features[at] - mean) AS contribution",
            "base_fc",
        )
    )


def fit_blend_weights(
    df: DataFrame, models_df: DataFrame, num_versions: int = NUM_BLENDED_VERSIONS
) -> DataFrame:
    """Fit non-negative least-squares weights to blend each state's latest scorable versions."""
    ranks = range(1, num_versions + 1)
    latest_df = get_latest_versions(
        models_df.filter("scorable").select("state", "version", "model"), num_versions
    )
    base_models_df = broadcast_if_small(latest_df)
    for rank in ranks:
        model_df = base_models_df.filter(f"recency = {rank}").drop("recency")
        df = score(
            df, model_df.withColumnRenamed("version", f"version_{rank}"), f"fc_{rank}"
        )
    mse_exprs = ", ".join(f"avg(pow(fc_{rank} - target_fc, 2))" for rank in ranks)
    version_cols = [f"version_{rank}" for rank in ranks]
    fitted_df = df.groupBy("state", *version_cols).agg(
        *alias_all(
            row_count="count(*)",
            best_single_mse=f"least({mse_exprs})",
            solution=non_negative_blend(
                gram_sums([*[f"fc_{rank}" for rank in ranks], "target_fc"])
            ),
        )
    )
    return fitted_df.selectExpr(
        "state",
        *version_cols,
        "row_count",
        *[f"solution[{rank}] AS weight_{rank}" for rank in ranks],
        "least(solution[0], best_single_mse) AS blend_mse",
        "best_single_mse",
    )


def model_evaluation(
    spark: SparkSession, data_dir: str, month: Month = OOT_MONTH
) -> DataFrame:
    """Compute error metrics for each scorable version on its state's out-of-time month."""
    df = read_labelled(spark, data_dir, month.period)
    models_df = Catalog(spark, data_dir).models()
    return evaluate_versions(df, models_df, new_run_folder(spark, "evaluation"))


def model_behaviour_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that predictions are near zero without wind, rise with wind speed and ignore the year."""
    return check_model_behaviour(Catalog(spark, data_dir).models())


def champion_attribution(
    spark: SparkSession, data_dir: str, month: Month = OOT_MONTH
) -> DataFrame:
    """Decompose each champion's out-of-time predictions into feature contributions."""
    catalog = Catalog(spark, data_dir)
    champions_df = catalog.models().join(
        catalog.champions(), ["state", "version"], "left_semi"
    )
    features_df = materialize(read_features(spark, data_dir, month.period))
    return compute_linear_contributions(features_df, champions_df.filter("scorable"))


def stack_weights(
    spark: SparkSession, data_dir: str, month: Month = OOT_MONTH
) -> DataFrame:
    """Return the optimal non-negative blend weights for each state's three latest models."""
    labelled_df = read_labelled(spark, data_dir, month.period)
    return fit_blend_weights(labelled_df, Catalog(spark, data_dir).models())
