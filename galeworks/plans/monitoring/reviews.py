"""Periodic reviews of each champion model as a new month's ground truth arrives.

A review is due after 7 and after 14 complete days of ground truth, and at month close. Each is a
regular monitoring run over every state's hourly data up to that state's cutoff day. The ``reviews``
table in the report location has one row per month, state and review, referencing the latest run.
"""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from galeworks.functions import alias_all
from galeworks.functions.clock import Month, is_full_hour, local_day, local_today
from galeworks.operators.dedupe import overwrite_matching
from galeworks.plans.defaults import AS_OF, MONITORED_MONTH
from galeworks.plans.gold.snapshots import Feeds, ingest_window
from galeworks.plans.ingest.generation import month_closure, wind_generation
from galeworks.plans.monitoring.comparison import DAY_HOURS
from galeworks.plans.monitoring.execution import (
    Execution,
    WindowSource,
    admit_states,
    monitor_champions,
    pin_champions,
)
from galeworks.plans.registry.catalog import Catalog
from galeworks.runtime import (
    run_concurrently,
    broadcast_if_small,
    materialize,
    new_execution_id,
    new_run_folder,
    create_small_df,
)
from galeworks.sources.landed import table_path
from galeworks.sources.stored import PartitionSpec, StoredTable, publish

REVIEW_DAYS = {"7_days": 7, "14_days": 14}
MONTH_REVIEW = "closed_month"
REVIEW_SCHEMA = """
    state string, review string, model_version string, last_day string, complete_days bigint,
    current_rows bigint, evaluated_rows bigint, drift_share double, data_drift boolean,
    current_nmae_pct double, baseline_nmae_pct double, performance_drift boolean, bias_mw double,
    execution_id string"""


def schedule_reviews(current_df: DataFrame, closed_df: DataFrame) -> DataFrame:
    """Return the last local day covered by each state's ``review``, or null if it is not yet due."""
    daily_df = current_df.groupBy("state", local_day("date").alias("day")).agg(
        *alias_all(is_complete=f"count(target_fc) = {DAY_HOURS}")
    )
    states_df = daily_df.groupBy("state").agg(
        *alias_all(
            complete="sort_array(collect_list(if(is_complete, day, NULL)))",
            latest="max(day)",
        )
    )
    cutoffs = {
        review: f"get(complete, {num_days - 1})"
        for review, num_days in REVIEW_DAYS.items()
    }
    return (
        states_df.join(
            closed_df.selectExpr("state", "true AS is_closed"), "state", "left"
        )
        .select(
            "state",
            *alias_all(**cutoffs, **{MONTH_REVIEW: "if(is_closed, latest, NULL)"}),
        )
        .unpivot("state", None, "review", "through")
    )


def _summarize_review(execution: Execution, review: str) -> DataFrame:
    daily_by_state = execution.daily().groupBy("state")
    agg_cols = alias_all(
        last_day="max(local_day)",
        complete_days=f"count_if(valid_hours = {DAY_HOURS})",
        bias_mw="try_divide(sum(bias_mw * valid_hours), sum(valid_hours))",
    )
    metadata_cols = alias_all(review=lit(review), execution_id=lit(execution.id))
    return execution.findings().join(
        daily_by_state.agg(*agg_cols, *metadata_cols), "state"
    )


def run_due_reviews(
    catalog: Catalog,
    feeds: Feeds,
    reference: WindowSource,
    month: Month,
    reports_dir: str,
    today: date | None = None,
) -> DataFrame:
    """Run all reviews that are due for the elapsed days of ``month`` and return their findings.

    The reference snapshot also supplies the two hours before the month. Rejected states and pending
    reviews are written to ``not_reviewed``. Nothing outside ``reports_dir`` is modified.
    """
    spark, today = catalog.spark, today or local_today()
    inputs_dir = f"{reports_dir}/inputs/{new_execution_id()}"
    first_day, last_day = month.period.local_days
    date_range = first_day, min(last_day, today - timedelta(days=1))
    closure_df = month_closure(wind_generation(feeds.readings, month), month, month)
    ingestion, champions, reference_df, closed_df = run_concurrently(
        spark,
        lambda: ingest_window(
            feeds, *date_range, reference.location, [inputs_dir], today=today
        ),
        lambda: pin_champions(catalog),
        lambda: publish(reference.load(spark, "reference"), f"{inputs_dir}/reference"),
        lambda: materialize(
            closure_df.filter((col("status") == "CLOSED") & (last_day < today))
        ),
    )
    current_df = ingestion.rows.filter(is_full_hour("date"))
    windows_df = reference_df.unionByName(
        current_df.withColumn("window_role", lit("current"))
    )
    states_df = broadcast_if_small(
        admit_states(windows_df, champions).select("state", "reason")
    )
    valid_df = current_df.join(states_df.filter("reason IS NULL"), "state", "left_semi")
    schedule_df = broadcast_if_small(schedule_reviews(valid_df, closed_df))

    def run_review(review: str) -> DataFrame:
        scheduled_df = current_df.join(
            schedule_df.filter(col("review") == review), "state"
        )
        review_df = scheduled_df.filter(local_day("date") <= col("through")).select(
            *current_df.columns
        )
        empty_df = create_small_df(spark, [], REVIEW_SCHEMA)
        if publish(review_df, f"{inputs_dir}/{review}").isEmpty():
            return empty_df
        sources = WindowSource(f"{inputs_dir}/reference"), WindowSource(
            f"{inputs_dir}/{review}"
        )
        return _summarize_review(
            monitor_champions(champions, *sources, reports_dir), review
        ).to(empty_df.schema)

    pending_reason = f"if(review = '{MONTH_REVIEW}', 'MONTH_OPEN', 'TOO_FEW_COMPLETE_DAYS') AS reason"
    rejected_df = states_df.filter("reason IS NOT NULL").join(
        ingestion.refusals, "state", "left_anti"
    )
    not_reviewed_df = (
        schedule_df.filter("through IS NULL")
        .selectExpr("state", "review", pending_reason)
        .unionByName(
            ingestion.refusals.unionByName(rejected_df), allowMissingColumns=True
        )
    )
    _, *review_results = run_concurrently(
        spark,
        lambda: publish(not_reviewed_df, f"{reports_dir}/not_reviewed/{month.slug}"),
        *[partial(run_review, review) for review in (*REVIEW_DAYS, MONTH_REVIEW)],
    )
    findings_df = materialize(reduce(DataFrame.union, review_results))
    StoredTable(
        spark, f"{reports_dir}/reviews", PartitionSpec("month", col("local_month"))
    ).merge(
        findings_df.withColumn("local_month", lit(str(month))),
        overwrite_matching(["local_month", "state", "review"]),
        parts=[str(month)],
    )
    return findings_df


def longitudinal_review(
    spark: SparkSession,
    data_dir: str,
    reference_month: Month = MONITORED_MONTH,
    month: Month = MONITORED_MONTH.shifted(1),
    today: date = AS_OF,
) -> DataFrame:
    """Report each champion's drift and error after 7 and 14 complete days and at month close."""
    reference = WindowSource(table_path(data_dir, "hourly_history"), reference_month)
    catalog = Catalog(spark, data_dir)
    feeds = Feeds.landed(spark, data_dir)
    reports_dir = new_run_folder(spark, "reviews")
    return run_due_reviews(catalog, feeds, reference, month, reports_dir, today).drop(
        "execution_id"
    )
