"""The command line: one subcommand per job, and ``query`` for any result by name."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from galeworks.errors import EmptyDatasetError
from galeworks.functions.clock import Month
from galeworks.operators.asof import StepFunction
from galeworks.plans.gold.snapshots import (
    Feeds,
    Ingestion,
    backfill,
    ingest_month,
    ingest_window,
)
from galeworks.plans.gold.upkeep import add_gold_rows
from galeworks.plans.ingest.checkpoints import read_capacity_steps, read_checkpoint_file
from galeworks.plans.lake.backup import lake_backup, restore
from galeworks.plans.lake.recovery import (
    REGISTRY_FOLDER,
    back_up_folder,
    restore_folder,
)
from galeworks.plans.monitoring.diagnosis import diagnose
from galeworks.plans.monitoring.evidence import export_evidence
from galeworks.plans.monitoring.execution import Execution, WindowSource, monitor
from galeworks.plans.monitoring.retraining import retrain_drifted
from galeworks.plans.monitoring.reviews import run_due_reviews
from galeworks.plans.registry.catalog import Catalog, Registry
from galeworks.plans.scoring.batches import Scorer
from galeworks.plans.scoring.forecasts import forecast_day_ahead
from galeworks.plans.scoring.requests import score_requests
from galeworks.plans.scoring.rollout import reload_champions, served_table
from galeworks.plans.training.continuous import TRAINERS, train_and_gate
from galeworks.queries import discover_queries
from galeworks.runtime import broadcast_if_small
from galeworks.session import build_session
from galeworks.sources.landed import read_table
from galeworks.sources.snapshots import load_snapshot
from galeworks.sources.stored import hourly_table, publish
from galeworks.streaming.feeds import (
    start_generation_hours,
    start_truth_join,
    start_weather_hours,
)
from galeworks.streaming.observations import start_daily_errors, start_rolling_wind
from galeworks.streaming.runner import Stream
from galeworks.streaming.scoring import start_scoring

log = logging.getLogger("galeworks")


def _month(text: str) -> Month:
    try:
        return Month.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a real month written YYYY-MM"
        ) from error


Arguments = argparse.Namespace
MONTH_ARG = {"type": _month, "metavar": "YYYY-MM"}
DAY_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
OPTIONS = {
    "data": {"help": "folder of landed tables"},
    "output": {"help": "folder to write to"},
    "lake": {
        "action": "append",
        "help": "where to publish; repeat it to name a fallback",
    },
    "checkpoints": {"help": "checkpoint CSV file to use instead of the landed table"},
    "registry": {
        "help": "folder with the models, aliases and runs that jobs have added"
    },
    "snapshot": {"help": "one hourly snapshot"},
    "table": {"help": "the consolidated Gold table"},
    "month": MONTH_ARG,
    "first": MONTH_ARG,
    "last": MONTH_ARG,
    "first-day": DAY_ARG,
    "last-day": DAY_ARG,
    "context": {"help": "snapshot with the two hours before the first day"},
    "weather-only": {"action": "store_true", "help": "leave generation out"},
    "window-months": {
        "type": int,
        "help": "length of a rolling window; expanding if absent",
    },
    "trainer": {"default": "stacking", "help": f"one of {', '.join(TRAINERS)}"},
    "search": {"default": "stacking", "help": "stacking, ridge, or none to skip it"},
    "reference": {"help": "snapshot of the reference window"},
    "current": {"help": "snapshot of the current window"},
    "reference-month": MONTH_ARG,
    "current-month": MONTH_ARG,
    "retrain-from": {"help": "snapshot on which to retrain the states that drifted"},
    "execution": {"help": "folder of a monitoring run"},
    "backup": {"help": "folder of a backup"},
    "source": {"help": "folder to back up"},
    "registry-folder": {
        "default": REGISTRY_FOLDER,
        "help": "where the registry lies in that folder",
    },
    "reports": {"help": "folder of monitoring runs"},
    "day": DAY_ARG,
    "service": {"help": "folder that records which models are served"},
    "inbox": {"help": "folder in which files land, with a subfolder per table"},
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "grain": {"default": "day", "choices": ("day", "month")},
}


def _load_capacity_steps(spark: SparkSession, args: Arguments) -> StepFunction:
    if args.checkpoints:
        return read_checkpoint_file(spark, args.checkpoints)
    return read_capacity_steps(spark, args.data)


def _build_feeds(spark: SparkSession, args: Arguments) -> Feeds:
    return Feeds.landed(spark, args.data, args.checkpoints)


def _build_catalog(spark: SparkSession, args: Arguments) -> Catalog:
    return (
        Registry(spark, args.data, args.registry)
        if args.registry
        else Catalog(spark, args.data)
    )


def _build_scorer(spark: SparkSession, args: Arguments) -> Scorer:
    if args.service:
        return Scorer(
            broadcast_if_small(served_table(spark, args.service).read()),
            _load_capacity_steps(spark, args),
        )
    return Scorer.pinned(_build_catalog(spark, args), _load_capacity_steps(spark, args))


def _print_location(ingestion: Ingestion) -> None:
    ingestion.refusals.groupBy("reason").count().show()
    if ingestion.location is None:
        raise EmptyDatasetError("Nothing was published.")
    print(ingestion.location)


def run_ingest_month(spark: SparkSession, args: Arguments) -> None:
    """Build, audit and publish one closed month of the Gold table."""
    _print_location(ingest_month(_build_feeds(spark, args), args.month, args.lake))


def run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Build one audited Gold snapshot over a range of months."""
    _print_location(
        backfill(_build_feeds(spark, args), args.first, args.last, args.lake)
    )


def run_ingest_window(spark: SparkSession, args: Arguments) -> None:
    """Build a snapshot of a few finished days for monitoring."""
    days = args.first_day, args.last_day
    _print_location(
        ingest_window(
            _build_feeds(spark, args), *days, args.context, args.lake, args.weather_only
        )
    )


def run_consolidate(spark: SparkSession, args: Arguments) -> None:
    """Add a Gold snapshot's new hours to the consolidated table."""
    delivery = load_snapshot(spark, args.snapshot).rows
    add_gold_rows(hourly_table(spark, args.table, "month"), delivery)


def run_train(spark: SparkSession, args: Arguments) -> None:
    """Audit, split, search, train, register, and decide on promotion."""
    registry = Registry(spark, args.data, args.registry)
    steps = _load_capacity_steps(spark, args)
    choices = args.window_months, args.trainer, args.search
    decisions = train_and_gate(registry, args.snapshot, steps, args.month, *choices)
    decisions.groupBy("decision", "reason").count().show(truncate=False)


def run_monitor(spark: SparkSession, args: Arguments) -> None:
    """Monitor the champions, and on request retrain the states that drifted."""
    if args.retrain_from and not (args.registry and args.current_month):
        raise ValueError("--retrain-from needs --registry and --current-month.")
    catalog = _build_catalog(spark, args)
    execution = monitor(
        catalog,
        WindowSource(args.reference, args.reference_month),
        WindowSource(args.current, args.current_month),
        args.output,
        training_requested=bool(args.retrain_from),
        html_report=True,
    )
    if args.retrain_from:
        outcomes = retrain_drifted(
            catalog, execution, args.retrain_from, args.current_month
        )
        outcomes.groupBy("training_status", "decision").count().show()
    print(execution.folder)


def run_diagnose(spark: SparkSession, args: Arguments) -> None:
    """Replay a monitoring run and write its daily errors and feature distributions."""
    diagnose(_build_catalog(spark, args), Execution(spark, args.execution), args.output)


def run_export_evidence(spark: SparkSession, args: Arguments) -> None:
    """Check and package the newest finished monitoring run, and show its hours."""
    export_evidence(spark, args.reports, args.output, args.day).show(truncate=False)


def run_review(spark: SparkSession, args: Arguments) -> None:
    """Hold the reviews that are due after 7 and 14 complete days of a month, and at its close."""
    reference = WindowSource(args.reference, args.reference_month)
    catalog = _build_catalog(spark, args)
    feeds = _build_feeds(spark, args)
    findings = run_due_reviews(catalog, feeds, reference, args.month, args.reports)
    findings.groupBy("review", "data_drift", "performance_drift").count().show()


def run_reload(spark: SparkSession, args: Arguments) -> None:
    """Take the present champions into service; one that fails to load leaves its predecessor."""
    print(
        f"{reload_champions(_build_catalog(spark, args), args.service).count()} states are served."
    )


def run_score(spark: SparkSession, args: Arguments) -> None:
    """Score the landed request batches with the champions."""
    requests = read_table(spark, args.data, "scoring_requests")
    predictions = score_requests(requests, _build_scorer(spark, args), args.output)
    publish(predictions, f"{args.output}/predictions")


def run_forecast(spark: SparkSession, args: Arguments) -> None:
    """Predict the next 24 hours from each landed weather forecast."""
    responses = read_table(spark, args.data, "forecast_responses")
    predictions = forecast_day_ahead(responses, _build_scorer(spark, args), args.output)
    publish(predictions, f"{args.output}/predictions")


def run_backup(spark: SparkSession, args: Arguments) -> None:
    """Export the object store with a verified manifest."""
    lake_backup(spark, args.data, args.backup)


def run_restore(spark: SparkSession, args: Arguments) -> None:
    """Restore a backup into an empty folder."""
    restore(spark, args.backup, args.output).show()


def run_backup_folder(spark: SparkSession, args: Arguments) -> None:
    """Copy a lake, its artifacts and its registry into a verified snapshot."""
    unbacked = back_up_folder(
        spark, args.source, args.backup, args.registry_folder, args.data
    )
    print(f"{unbacked.count()} champions have no artifact in the snapshot.")


def run_restore_folder(spark: SparkSession, args: Arguments) -> None:
    """Restore such a snapshot into an empty folder, and show its champions."""
    restore_folder(
        spark, args.backup, args.output, args.registry_folder, args.data
    ).show()


STREAMS = {
    "generation-hours": lambda stream, args: start_generation_hours(stream),
    "weather-hours": lambda stream, args: start_weather_hours(stream),
    "truth-join": lambda stream, args: start_truth_join(
        stream, _load_capacity_steps(stream.spark, args)
    ),
    "rolling-wind": lambda stream, args: start_rolling_wind(stream),
    "scoring": lambda stream, args: start_scoring(
        stream, _build_scorer(stream.spark, args)
    ),
    "daily-errors": lambda stream, args: start_daily_errors(
        stream,
        broadcast_if_small(_build_catalog(stream.spark, args).scorable_champions()),
    ),
}


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current as files land in an inbox."""
    stream = Stream(spark, args.inbox, args.output, args.every, args.grain)
    STREAMS[args.name](stream, args).awaitTermination()


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a query with its default settings, and show the result or write it as Parquet."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(prog="galeworks", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        run: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        job = jobs.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.set_defaults(run=run)
        for option in f"{required} {optional}".split():
            job.add_argument(
                f"--{option}", required=option in required.split(), **OPTIONS[option]
            )
        return job

    add(run_ingest_month, "data month lake", "checkpoints")
    add(run_backfill, "data first last lake", "checkpoints")
    add(
        run_ingest_window,
        "data first-day last-day context lake",
        "weather-only checkpoints",
    )
    add(run_consolidate, "snapshot table")
    add(
        run_train,
        "data snapshot month registry",
        "window-months trainer search checkpoints",
    )
    add(
        run_monitor,
        "data reference current output",
        "reference-month current-month registry retrain-from",
    )
    add(run_diagnose, "data execution output", "registry")
    add(run_export_evidence, "reports output", "day")
    add(
        run_review,
        "data reference month reports",
        "reference-month registry checkpoints",
    )
    add(run_reload, "data service", "registry")
    add(run_score, "data output", "registry service checkpoints")
    add(run_forecast, "data output", "registry service checkpoints")
    add(run_backup, "data backup")
    add(run_restore, "backup output")
    add(run_backup_folder, "source backup", "registry-folder data")
    add(run_restore_folder, "backup output", "registry-folder data")
    stream = add(
        run_stream, "data inbox output", "every grain registry service checkpoints"
    )
    stream.add_argument("name", choices=STREAMS)
    query = add(run_query, "data", "output")
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one job. A refused input ends with its reason and exit status 1."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except ValueError as refusal:
        log.error("%s", refusal)
        return 1
    return 0
