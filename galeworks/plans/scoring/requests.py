"""Request validation, batch scoring and prediction parity checks between deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from galeworks.functions import first_matching_label, alias_all
from galeworks.functions.clock import parse_iso_instant
from galeworks.plans.ingest.checkpoints import read_capacity_steps
from galeworks.plans.lake.objects import RESTORED_SITE, SOURCE_SITE
from galeworks.plans.registry.catalog import Catalog
from galeworks.plans.scoring.batches import Scorer, first_bad_field
from galeworks.runtime import new_run_folder
from galeworks.sources.landed import read_table

FC_TOLERANCE, MW_TOLERANCE = 1e-12, 1e-9
RESPONSE_COLUMNS = [
    "batch_id",
    "position AS item_no",
    "state",
    "date",
    "model_version",
    "predicted_fc",
    "predicted_mw",
]


def explode_request_items(requests_df: DataFrame) -> DataFrame:
    """Explode requests to one row per item, parsing ``date`` to UTC (null if unparseable)."""
    items_df = requests_df.selectExpr(
        "*", "posexplode_outer(predictions) AS (position, item)"
    )
    return items_df.select("batch_id", "state", "position", "item.*").withColumn(
        "date", parse_iso_instant("date")
    )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Count each batch's items that violate the schema and report the first invalid item and field."""
    items_df = explode_request_items(requests_df).withColumn("field", first_bad_field())
    first_invalid_expr = "min(struct(position, field)) FILTER (WHERE field IS NOT NULL)"
    summary_df = items_df.groupBy("batch_id", "state").agg(
        *alias_all(
            item_count="int(count(position))",
            bad_items="int(count(position, field))",
            first_bad_item=f"({first_invalid_expr}).position",
            first_bad_field=f"if(count(position) > 0, ({first_invalid_expr}).field, NULL)",
        )
    )
    status = first_matching_label(
        EMPTY="item_count = 0", INVALID="bad_items > 0", otherwise="OK"
    )
    return summary_df.withColumn("status", status)


def score_requests(
    requests_df: DataFrame, scorer: Scorer, output_dir: str
) -> DataFrame:
    """Score every item in the valid batches and report the rejected batches."""
    scored_df = scorer.predict_and_report(
        explode_request_items(requests_df), "batch_id", output_dir
    )
    return scored_df.selectExpr(*RESPONSE_COLUMNS)


def compare_deployments(responses_df: DataFrame) -> DataFrame:
    """Check, per probe batch, that the restored deployment's predictions match the source's."""
    is_valid = """(date IS NOT NULL AND predicted_fc BETWEEN 0 AND 1
        AND predicted_mw >= 0 AND predicted_mw < double('inf')) IS TRUE"""
    item_diffs_df = (
        responses_df.filter(col("site").isin(SOURCE_SITE, RESTORED_SITE))
        .selectExpr(
            "*", f"if(site = '{SOURCE_SITE}', 1, 2) AS side", f"{is_valid} AS is_valid"
        )
        .groupBy("probe_id", "item_no")
        .agg(
            *alias_all(
                sides="bit_count(bit_or(side))",
                valid_sides="bit_count(bit_or(if(is_valid, side, 0)))",
                dates_differ="min(date) < max(date)",
                fc_diff="max(predicted_fc) - min(predicted_fc)",
                mw_diff="max(predicted_mw) - min(predicted_mw)",
            )
        )
    )
    probe_summary_df = item_diffs_df.groupBy("probe_id").agg(
        *alias_all(
            paired_items="count_if(sides = 2)",
            unpaired_items="count_if(sides = 1)",
            invalid_rows="sum(sides - valid_sides)",
            date_mismatches="count_if(valid_sides = 2 AND dates_differ)",
            max_fc_diff="max(fc_diff) FILTER (WHERE valid_sides = 2)",
            max_mw_diff="max(mw_diff) FILTER (WHERE valid_sides = 2)",
        )
    )
    return probe_summary_df.selectExpr(
        "*",
        f"""(unpaired_items + invalid_rows + date_mismatches = 0
            AND max_fc_diff <= {FC_TOLERANCE}
            AND max_mw_diff <= {MW_TOLERANCE}) IS TRUE AS passed""",
    )


def load_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Load a scorer pinned to the current champions and capacity checkpoints in ``data_dir``."""
    return Scorer.pinned(Catalog(spark, data_dir), read_capacity_steps(spark, data_dir))


def scoring_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every scoring batch against the request schema."""
    return validate_requests(read_table(spark, data_dir, "scoring_requests"))


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score request batches with each state's champion, returning capacity factor and MW."""
    requests_df = read_table(spark, data_dir, "scoring_requests")
    output_dir = new_run_folder(spark, "scoring")
    return score_requests(requests_df, load_scorer(spark, data_dir), output_dir)


def prediction_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a restored deployment returns the same predictions as its source."""
    return compare_deployments(read_table(spark, data_dir, "probe_responses"))
