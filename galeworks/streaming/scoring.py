"""Streaming job that scores request batches on arrival and stores each prediction exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from galeworks.functions import alias_all
from galeworks.plans.scoring.batches import Scorer, batch_verdicts
from galeworks.plans.scoring.requests import (
    RESPONSE_COLUMNS,
    load_scorer,
    explode_request_items,
)
from galeworks.runtime import run_concurrently, materialize
from galeworks.sources.stored import MicroBatch
from galeworks.streaming.runner import Stream, replay

REQUESTS_TABLE = "scoring_requests"


def update_predictions(
    stream: Stream, scorer: Scorer, requests: DataFrame, batch: MicroBatch
) -> None:
    """Append predictions for accepted requests and quarantine rejected requests with a reason."""
    validated = materialize(scorer.judge(explode_request_items(requests), "batch_id"))
    predictions = scorer.predict(validated, "batch_id").selectExpr(*RESPONSE_COLUMNS)
    rejection_reasons = batch_verdicts(validated, "batch_id").filter(
        "status != 'SCORED'"
    )
    rejected = requests.join(
        rejection_reasons.selectExpr("batch_id", "status AS reason"), "batch_id"
    )
    run_concurrently(
        stream.spark,
        lambda: stream.table("predictions").append(predictions, batch),
        lambda: stream.table("quarantine").append(rejected, batch),
    )


def reconcile_requests(stream: Stream) -> DataFrame:
    """Return one row per received request batch, with its prediction summary or rejection reason."""
    predictions = stream.table("predictions").read()
    scored = predictions.groupBy("batch_id", "state").agg(
        *alias_all(
            status="'SCORED'",
            stored_items="count(*)",
            total_mw="sum(predicted_mw)",
            peak_mw="max(predicted_mw)",
        )
    )
    quarantine = stream.table("quarantine").read()
    rejected = quarantine.selectExpr(
        "batch_id", "state", "reason AS status", "0L AS stored_items"
    )
    return scored.unionByName(rejected, allowMissingColumns=True)


def start_scoring(stream: Stream, scorer: Scorer) -> StreamingQuery:
    """Start a query that scores incoming requests and writes to the ``predictions`` table."""
    return stream.start(
        stream.read(REQUESTS_TABLE), partial(update_predictions, stream, scorer)
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all request batches as a stream and return the outcome of each."""
    start_query = partial(start_scoring, scorer=load_scorer(spark, data_dir))
    return reconcile_requests(
        replay(spark, data_dir, {REQUESTS_TABLE: "received_at"}, start_query)
    )
