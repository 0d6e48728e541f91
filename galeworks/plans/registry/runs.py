"""Run tracking: the log of each run's metrics, parameters, tags and input datasets."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    inline,
    lit,
    sha2,
    struct,
    substring,
)

from galeworks.functions import first_matching_label, alias_all
from galeworks.functions.numbers import finite_or_null
from galeworks.operators.dedupe import keep_greatest
from galeworks.runtime import new_run_folder
from galeworks.sources.deliveries import split_into_deliveries
from galeworks.sources.landed import read_table
from galeworks.sources.stored import StoredTable

RECORD_KEY = ["run_id", "kind", "name"]
DELIVERIES_PER_COMPACTION = 64
STANDARD_METRICS = ("oot_mae_mw", "oot_nmae_pct", "oot_r2_score")

# Versions are digit strings without leading zeros, so this sorts them numerically at any length.
VERSION_ORDER = "struct(length(version), version)"


def _stable_repr(part: Any) -> Any:
    """Represent a function by its name and bound arguments, and any other value as a string."""
    if isinstance(part, partial):
        return [part.func, part.args, part.keywords]
    return getattr(part, "__qualname__", None) or str(part)


def derive_run_id(*key_parts: Any) -> str:
    """Hash a run's definition into a deterministic ID, so that a restart resumes the same run."""
    return hashlib.sha256(
        json.dumps(key_parts, default=_stable_repr).encode()
    ).hexdigest()[:32]


def state_run_id(run_id: str) -> Column:
    """Return the per-state run ID under which a multi-state run logs each state's records."""
    return substring(sha2(concat(lit(f"{run_id}/"), "state"), 256), 1, 32)


def to_run_records(
    runs_df: DataFrame, run_id: Column, **values_by_kind: Mapping[str, Any]
) -> DataFrame:
    """Convert a DataFrame with one row per run into run log records.

    Each keyword is a record kind (``metric``, ``param``, ``tag`` or ``input``) and maps names to
    columns or literals. Null values are dropped.
    """

    def to_struct(kind: str, name: str, value: Any) -> Column:
        value_text, value_num = (None, value) if kind == "metric" else (value, None)
        return struct(
            lit(kind),
            lit(name),
            lit(value_text).cast("string"),
            lit(value_num).cast("double"),
        )

    structs = [
        to_struct(kind, *entry)
        for kind, values in values_by_kind.items()
        for entry in values.items()
    ]
    return runs_df.select(
        run_id.alias("run_id"),
        inline(array(*structs)).alias("kind", "name", "value_text", "value_num"),
    ).filter("value_text IS NOT NULL OR value_num IS NOT NULL")


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each run, kind and name, even if its value is null."""
    cleaned_df = records_df.select(
        *RECORD_KEY,
        "record_id",
        "value_text",
        finite_or_null("value_num").alias("value_num"),
        "logged_at",
    )
    return keep_greatest(cleaned_df, RECORD_KEY, ["logged_at", "record_id"])


def pivot_run_values(
    records_df: DataFrame, **fields: tuple[str, str, str]
) -> DataFrame:
    """Pivot the latest records to one row per run. Each keyword selects a (kind, name, column)."""
    predicates = {
        key: f"kind = '{kind}' AND name = '{name}'"
        for key, (kind, name, _) in fields.items()
    }
    agg_exprs = {
        key: f"max(if({predicates[key]}, {column}, NULL))"
        for key, (*_, column) in fields.items()
    }
    filtered_df = records_df.filter(" OR ".join(predicates.values()))
    return (
        get_latest_records(filtered_df).groupBy("run_id").agg(*alias_all(**agg_exprs))
    )


def resolve_metrics(
    records_df: DataFrame, metric_names: Sequence[str] = STANDARD_METRICS
) -> DataFrame:
    """Return each run's value for each metric name, and how it was resolved.

    Legacy runs logged names with a year suffix. If the canonical name is missing, a single legacy
    name is used as a fallback; multiple legacy names are ambiguous and yield no value.
    """
    is_metric = "kind = 'metric' AND value_num IS NOT NULL"
    is_canonical = "name = metric_name"
    is_legacy = r"regexp_extract(name, r'(?s)\A(.*)_\d{4}\z') = metric_name"
    candidates_df = (
        get_latest_records(records_df)
        .withColumn("metric_name", explode(lit(list(metric_names))))
        .groupBy("run_id", "metric_name")
        .agg(
            *alias_all(
                plain=f"max(struct(name, value_num)) FILTER (WHERE {is_metric} AND {is_canonical})",
                legacy=f"max(struct(name, value_num)) FILTER (WHERE {is_metric} AND {is_legacy})",
                legacy_names=f"count_if({is_metric} AND {is_legacy})",
            )
        )
    )
    resolution = first_matching_label(
        CANONICAL="plain IS NOT NULL",
        LEGACY="legacy_names = 1",
        AMBIGUOUS="legacy_names > 1",
        otherwise="MISSING",
    )
    resolved_expr = "coalesce(plain, if(legacy_names = 1, legacy, NULL))"
    return candidates_df.select(
        "run_id",
        "metric_name",
        resolution.alias("resolution"),
        *alias_all(
            source_name=f"{resolved_expr}.name",
            metric_value=f"{resolved_expr}.value_num",
        ),
    )


def build_version_lineage(versions_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Join each model version to the datasets of its training run and hyperparameter search."""
    runs_df = pivot_run_values(
        records_df,
        training_source=("input", "training", "value_text"),
        testing_source=("input", "testing", "value_text"),
        optimization_run_id=("tag", "optimization_run_id", "value_text"),
    )
    searches_df = runs_df.selectExpr(
        "run_id AS optimization_run_id", "training_source AS search_source"
    )
    latest_df = versions_df.groupBy("state", "run_id").agg(
        *alias_all(newest=f"max({VERSION_ORDER}).version")
    )
    return (
        versions_df.join(latest_df, ["state", "run_id"])
        .join(runs_df, "run_id", "left")
        .join(searches_df, "optimization_run_id", "left")
        .selectExpr(
            "state",
            "version",
            "run_id",
            "training_source",
            "testing_source",
            "optimization_run_id",
            "search_source",
            "training_source = search_source AS same_training_data",
            "version = newest AS latest_of_run",
        )
    )


def compare_treatments(records_df: DataFrame) -> DataFrame:
    """Compare each treatment run's metrics with its experiment's latest expanding-window run."""
    runs_df = pivot_run_values(
        records_df,
        experiment=("tag", "experiment", "value_text"),
        treatment=("tag", "treatment", "value_text"),
        tag_record=("tag", "treatment", "record_id"),
        mae=("metric", "oot_mae_mw", "value_num"),
        nmae=("metric", "oot_nmae_pct", "value_num"),
        r2=("metric", "oot_r2_score", "value_num"),
        train_rows=("metric", "train_rows", "value_num"),
    ).filter("experiment IS NOT NULL")
    baselines_df = (
        runs_df.filter("treatment = 'expanding'")
        .groupBy("experiment")
        .agg(
            *alias_all(
                base="max(struct(tag_record, run_id, mae, nmae, r2, train_rows))"
            )
        )
    )
    return (
        runs_df.filter("treatment != 'expanding'")
        .join(baselines_df, "experiment", "left")
        .selectExpr(
            "run_id",
            "experiment",
            "treatment",
            "base.run_id AS baseline_run_id",
            "mae - base.mae AS mae_delta_mw",
            "100 * try_divide(mae - base.mae, base.mae) AS mae_delta_pct",
            "nmae - base.nmae AS nmae_delta_pp",
            "r2 - base.r2 AS r2_delta",
            "100 * (1 - try_divide(train_rows, base.train_rows)) AS row_reduction_pct",
        )
    )


def merge_run_records(
    table: StoredTable,
    batch_df: DataFrame,
    compact_every: int = DELIVERIES_PER_COMPACTION,
) -> None:
    """Append run records to a table that is deduplicated on read by ``get_latest_records``.

    Batches may arrive out of order or be replayed. Appending leaves existing files untouched, and
    the table is periodically compacted to remove superseded records.
    """
    table.append(get_latest_records(batch_df))
    if table.version().number % (compact_every + 1) == compact_every:
        table.publish(get_latest_records(table.read()))


def run_records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert run records in batches and return each run's latest metrics, parameters, tags and inputs."""
    table = StoredTable(spark, new_run_folder(spark, "run-records"))
    for batch_df in split_into_deliveries(
        read_table(spark, data_dir, "run_records"), "record_id"
    ):
        merge_run_records(table, batch_df)
    return get_latest_records(table.read())


def metric_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's standard metrics by canonical name or a unique year-suffixed legacy name."""
    return resolve_metrics(read_table(spark, data_dir, "run_records"))


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each model version to the datasets and hyperparameter search run that produced it."""
    versions_df = read_table(spark, data_dir, "model_versions")
    return build_version_lineage(
        versions_df, read_table(spark, data_dir, "run_records")
    )


def treatment_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged results of each training-window experiment with its baseline."""
    return compare_treatments(read_table(spark, data_dir, "run_records"))
