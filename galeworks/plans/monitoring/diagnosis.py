"""Replay a recorded monitoring run to break its error down by day.

Diagnosis changes no data, threshold or alias. It first verifies that the replay matches the
recorded run, since the breakdown would otherwise not apply to that run.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_list, expr, sort_array

from galeworks.functions import first_matching_label, alias_all
from galeworks.functions.clock import Month, local_day
from galeworks.functions.statistics import sorted_quantile
from galeworks.operators.rules import require_no_violations
from galeworks.plans.defaults import MONITORED_MONTH, OOT_MONTH
from galeworks.plans.measures import metric_columns
from galeworks.plans.monitoring.drift import describe_distributions, read_windows
from galeworks.plans.monitoring.execution import (
    ROLES,
    Execution,
    admit_states,
    current_performance,
    describe_windows,
    load_windows,
    monitor_history,
    nmae_differs,
)
from galeworks.plans.registry.catalog import Catalog, score
from galeworks.runtime import (
    run_concurrently,
    broadcast_if_small,
    materialize,
    new_run_folder,
)
from galeworks.sources.csv_files import write_csv


def daily_errors(scored: DataFrame) -> DataFrame:
    """Compute error metrics per state and local day, with the delta from the reference NMAE."""
    daily_metrics = scored.groupBy(
        "state", local_day("date").alias("local_day"), "window_role"
    ).agg(
        *alias_all(weather_hours="count(*)", valid_hours="count(target_fc)"),
        *metric_columns("mae_mw", "max_capacity_mw", "nmae_pct"),
    )

    def reference_agg(aggregate: str, value: str) -> str:
        reference_value = f"if(window_role = 'reference', {value}, NULL)"
        return f"{aggregate}({reference_value}) OVER (PARTITION BY state)"

    baseline_nmae = f"""try_divide(
        100 * {reference_agg("sum", "mae_mw * valid_hours")},
        {reference_agg("sum", "valid_hours")} * {reference_agg("max", "max_capacity_mw")})"""
    return daily_metrics.withColumns(
        {
            "local_day": col("local_day").cast("string"),
            "delta_vs_baseline_pp": expr(f"nmae_pct - {baseline_nmae}"),
        }
    )


def rank_against_reference_errors(daily_metrics: DataFrame) -> DataFrame:
    """Rank each current day's NMAE against its state's reference days (at most 31)."""
    reference_error = expr("if(window_role = 'reference', nmae_pct, NULL)")
    sorted_errors = sort_array(
        collect_list(reference_error).over(Window.partitionBy("state"))
    )
    return (
        daily_metrics.withColumn("earlier", sorted_errors)
        .filter("window_role = 'current' AND nmae_pct IS NOT NULL")
        .select(
            "state",
            "local_day",
            "nmae_pct",
            *alias_all(
                reference_days="bigint(size(earlier))",
                reference_median=sorted_quantile("earlier", 0.5),
                reference_p90=sorted_quantile("earlier", 0.9),
                reference_max="array_max(earlier)",
                days_at_least="bigint(size(filter(earlier, other -> other >= nmae_pct)))",
            ),
        )
    )


def _find_replay_mismatches(
    summary: DataFrame, models: DataFrame, scored: DataFrame
) -> DataFrame:
    """Return the states whose replay differs from the summary; ``difference`` gives the reason."""
    replayed = describe_windows(scored).join(
        current_performance(scored), "state", "left"
    )

    def windows_differ(*fields: str) -> str:
        paths = [f"{role}_window.{field}" for role in ROLES for field in fields]
        return " OR ".join(f"NOT {path} <=> recorded.{path}" for path in paths)

    difference = first_matching_label(
        MODEL_RUN="NOT run_id <=> recorded.model.run_id",
        ROW_COUNT=windows_differ("row_count"),
        WINDOW_BOUNDS=windows_differ("start_date", "end_date"),
        TRUTH_COVERAGE="evaluated_rows != recorded.performance.evaluated_rows",
        CURRENT_NMAE=nmae_differs("nmae_pct", "recorded.performance.current_nmae_pct"),
    )
    return (
        summary.selectExpr("state", "struct(*) AS recorded")
        .join(models.select("state", "run_id"), "state", "left")
        .join(replayed, "state", "left")
        .select("state", difference.alias("difference"))
        .filter("difference IS NOT NULL")
    )


def diagnose(catalog: Catalog, execution: Execution, output_dir: str) -> DataFrame:
    """Replay a run with the models and windows in its summary and write three CSV reports.

    Uses the recorded model versions, even if they are no longer the champions.
    """
    spark = catalog.spark
    summary = execution.summary.read()
    recorded_models = catalog.models().join(
        summary.select("state", "model.version"), ["state", "version"]
    )
    windows, models = run_concurrently(
        spark,
        lambda: load_windows(spark, *execution.window_sources()),
        lambda: broadcast_if_small(
            recorded_models.filter("scorable").select("state", "run_id", "model")
        ),
    )
    scored = score(windows, models)
    daily_metrics, _ = run_concurrently(
        spark,
        lambda: materialize(daily_errors(scored)),
        lambda: require_no_violations(
            _find_replay_mismatches(summary, models, scored),
            "The run cannot be replayed.",
        ),
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            daily_metrics.filter("window_role = 'current'"),
            f"{output_dir}/current_days.csv",
        ),
        lambda: write_csv(
            daily_metrics.filter("window_role = 'reference'"),
            f"{output_dir}/reference_days.csv",
        ),
        lambda: write_csv(
            describe_distributions(scored), f"{output_dir}/distributions.csv"
        ),
    )
    return daily_metrics


def monitoring_diagnosis(
    spark: SparkSession,
    data_dir: str,
    reference: Month = OOT_MONTH,
    current: Month = MONITORED_MONTH,
) -> DataFrame:
    """Run monitoring, replay the run and compare each day's error with the reference month."""
    catalog = Catalog(spark, data_dir)
    execution = monitor_history(catalog, data_dir, reference, current)
    return diagnose(catalog, execution, new_run_folder(spark, "diagnosis"))


def error_precedents(
    spark: SparkSession,
    data_dir: str,
    reference: Month = OOT_MONTH,
    current: Month = MONITORED_MONTH,
) -> DataFrame:
    """Compare each monitored day's error with the reference month's daily error distribution."""
    windows = materialize(read_windows(spark, data_dir, reference, current))
    states = admit_states(windows, Catalog(spark, data_dir).scorable_champions())
    scored = score(
        windows,
        broadcast_if_small(states.filter("reason IS NULL").select("state", "model")),
    )
    return rank_against_reference_errors(daily_errors(scored))
