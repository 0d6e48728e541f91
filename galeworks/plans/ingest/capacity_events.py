"""Extract wind units released for commercial operation from the regulator's paginated JSON."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from galeworks.errors import DataQualityError, SchemaError
from galeworks.functions import first_matching_label, alias_all
from galeworks.functions.clock import format_month, parse_day
from galeworks.functions.numbers import parse_grouped_decimal
from galeworks.functions.text import normalized_key, parse_json_object, trim_whitespace
from galeworks.operators.ordered import time_block, with_running_totals
from galeworks.plans.ingest.checkpoints import valid_lines
from galeworks.runtime import run_concurrently, materialize, new_run_folder
from galeworks.sources.landed import read_table
from galeworks.sources.stored import publish

log = logging.getLogger(__name__)

# The regulator's field names and its generation type code for wind.
RECORD_FIELDS = (
    "_id",
    "CodCEG",
    "NumUgUsina",
    "SigTipoGeracao",
    "SigUFUsina",
    "MdaPotenciaLiberadaComercial",
    "DatLiberOpComerRealizado",
)
WIND_CODE = "EOL"

KW_PER_MW = 1000
RECORD_SCHEMA = ", ".join(f"{name}: string" for name in RECORD_FIELDS)
PAGE_SCHEMA = f"success boolean, result struct<records: array<struct<{RECORD_SCHEMA}>>>"
EVENT_COLUMNS = [
    "record_id",
    "effective_date",
    "plant_id",
    "generation_unit",
    "state",
    "capacity_added_mw",
]


@dataclass(frozen=True)
class EventExtract:
    """Extraction result: the published events, their total capacity and the invalid record count."""

    events: DataFrame
    total_mw: float
    invalid_records: int


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``records``, setting ``reason`` for malformed or failed pages."""
    parsed = pages.withColumn("page", parse_json_object("body", PAGE_SCHEMA))
    reason = first_matching_label(
        MALFORMED="page IS NULL", FAILED="page.success IS NOT TRUE"
    )
    records = "if(page.success, page.result.records, NULL)"
    return parsed.select(*pages.columns, *alias_all(records=records, reason=reason))


def deduplicate_records(parsed_pages: DataFrame) -> DataFrame:
    """Keep the first record per ID, parse its fields and add ``is_wind`` and ``is_valid`` flags.

    Records without an ID are grouped into one invalid row, with their count in ``copies``.
    """
    records = parsed_pages.selectExpr(
        "page_id", "posexplode(records) AS (position, record)"
    )
    deduped_df = records.groupBy(
        expr("try_cast(record._id AS bigint) AS record_id")
    ).agg(
        *alias_all(
            record="min(struct(page_id, position, record)).record", copies="count(*)"
        )
    )
    typed_df = deduped_df.withColumns(
        {
            "effective_date": parse_day("record.DatLiberOpComerRealizado"),
            "plant_id": trim_whitespace("record.CodCEG"),
            "generation_unit": trim_whitespace("record.NumUgUsina"),
            "state": normalized_key("record.SigUFUsina"),
            "capacity_added_mw": (
                parse_grouped_decimal("record.MdaPotenciaLiberadaComercial") / KW_PER_MW
            ),
            "is_wind": normalized_key("record.SigTipoGeracao") == WIND_CODE,
        }
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in EVENT_COLUMNS)
    return typed_df.withColumn(
        "is_valid", expr(f"{is_complete} AND capacity_added_mw > 0")
    )


def _select_valid_events(records: DataFrame) -> DataFrame:
    return records.filter("is_wind AND is_valid").select(*EVENT_COLUMNS)


def parse_wind_events(pages: DataFrame) -> DataFrame:
    """Parse the pages into one row per released wind unit."""
    return _select_valid_events(deduplicate_records(parse_pages(pages)))


def extract_events(pages: DataFrame, output_dir: str) -> EventExtract:
    """Write the wind events under ``output_dir`` and quarantine failed and malformed pages.

    Raises ``SchemaError`` if a field is missing from all records, which indicates schema drift
    in the feed, and ``DataQualityError`` if no valid events remain.
    """
    parsed = parse_pages(pages)
    bad_pages = parsed.filter("reason IS NOT NULL").drop("records")
    records, _ = run_concurrently(
        pages.sparkSession,
        lambda: materialize(deduplicate_records(parsed)),
        lambda: publish(bad_pages, f"{output_dir}/quarantine/pages"),
    )
    stats = records.selectExpr(
        "count(*) AS records",
        "sum(if(record_id IS NULL, copies, int((is_wind AND NOT is_valid) IS TRUE))) AS invalid",
        "sum(capacity_added_mw) FILTER (WHERE is_wind AND is_valid) AS total_mw",
        *[f"count(record.{name}) AS {name}" for name in RECORD_FIELDS],
    ).first()
    missing_fields = [name for name in RECORD_FIELDS if not stats[name]]
    if stats.records and missing_fields:
        raise SchemaError(
            f"Fields absent from all records: {', '.join(missing_fields)}."
        )
    if stats.total_mw is None:
        raise DataQualityError("No valid wind capacity event remains.")
    log.info(
        "Dropped %d invalid records; %.1f MW released", stats.invalid, stats.total_mw
    )
    events = publish(_select_valid_events(records), f"{output_dir}/capacity_events")
    return EventExtract(events, stats.total_mw, stats.invalid)


def aggregate_monthly_capacity(events: DataFrame) -> DataFrame:
    """Sum released capacity per state and month, then add a running total over that small result."""
    monthly_totals = events.groupBy(
        "state", format_month("effective_date").alias("event_month")
    ).agg(
        *alias_all(
            event_count="count(*)",
            plant_count="count(DISTINCT plant_id)",
            added_mw="sum(capacity_added_mw)",
        )
    )
    cumulative_window = Window.partitionBy("state").orderBy("event_month")
    return monthly_totals.withColumn(
        "cumulative_mw", F.sum("added_mw").over(cumulative_window)
    )


def reconcile_capacity(events: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compare each checkpoint with the cumulative capacity released as of its reference date.

    Daily totals and checkpoints are unioned into one timeline per state, so a running total
    covers every checkpoint without a range join to all earlier events.
    """
    daily_totals = events.groupBy("state", col("effective_date").alias("day")).agg(
        *alias_all(events="count(*)", added_mw="sum(capacity_added_mw)")
    )
    checkpoint_rows = checkpoints.selectExpr(
        "*", "date(reference_date) AS day", "0L AS events", "0D AS added_mw"
    )
    totals = with_running_totals(
        materialize(
            checkpoint_rows.unionByName(daily_totals, allowMissingColumns=True)
        ),
        keys=["state"],
        order=["day", "line_id"],
        block=time_block("day", "year"),
        event_count="events",
        released_mw="added_mw",
    )
    return totals.filter("line_id IS NOT NULL").selectExpr(
        "line_id",
        "state",
        "reference_date",
        "capacity_mw",
        "event_count",
        "released_mw",
        "100 * released_mw / capacity_mw AS coverage_pct",
    )


def capacity_events_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a validated table of wind units released for commercial operation."""
    pages = read_table(spark, data_dir, "capacity_pages")
    return extract_events(pages, new_run_folder(spark, "capacity-events")).events


def capacity_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the released wind capacity per state and month."""
    return aggregate_monthly_capacity(
        parse_wind_events(read_table(spark, data_dir, "capacity_pages"))
    )


def capacity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each bulletin's capacity covered by the regulator's unit releases."""
    events = parse_wind_events(read_table(spark, data_dir, "capacity_pages"))
    return reconcile_capacity(
        events, valid_lines(read_table(spark, data_dir, "capacity_checkpoints"))
    )
