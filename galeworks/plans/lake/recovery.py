"""Verified backup and restore of a file system folder: lake files, model artifacts and registry.

A snapshot contains the copied ``files``, a ``manifest`` of keys, sizes and hashes, the registry's
``champions``, and a report of champions with missing artifacts. Like a backup of the object table,
it is marked incomplete until everything has been read back and verified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    explode,
    expr,
    lit,
    regexp_replace,
    substr,
)

from galeworks.errors import SnapshotError
from galeworks.functions import alias_all
from galeworks.operators.rules import require_no_violations, require_rows
from galeworks.plans.ingest.checkpoints import read_capacity_steps
from galeworks.plans.lake.backup import is_complete, write_backup_status
from galeworks.plans.lake.objects import SOURCE_SITE, diff_objects, filter_by_site
from galeworks.plans.registry.catalog import Registry
from galeworks.plans.scoring.batches import Scorer
from galeworks.plans.scoring.requests import FC_TOLERANCE, MW_TOLERANCE, score_requests
from galeworks.runtime import (
    run_concurrently,
    disable_broadcast,
    broadcast_if_small,
    materialize,
    new_execution_id,
    new_run_folder,
)
from galeworks.sources.files import FileSystem
from galeworks.sources.folders import hash_folder, is_inside, write_files
from galeworks.sources.landed import read_table
from galeworks.sources.stored import StoredTable, publish

REGISTRY_FOLDER = "registry"
CHAMPION_KEY = ["state", "version", "run_id"]
# Suffix for object key segments that are not usable as file names. "%" itself is escaped as "%25".
KEY_PLACEHOLDER = "%00"


def _decode_object_key(file_key: str) -> Column:
    return expr(f"replace(replace({file_key}, '{KEY_PLACEHOLDER}', ''), '%25', '%')")


def _parent_folders(key: str) -> Column:
    prefixes = f"transform(split({key}, '/'), (part, depth) -> substring_index({key}, '/', depth))"
    return explode(expr(prefixes)).alias("folder")


def export_objects(objects: DataFrame, folder: str) -> None:
    """Write each object to the file ``bucket/object_key``, escaping keys only where needed."""
    escaped_path = """concat(replace(replace(bucket, '%', '%25'), '/', '%2F'), '/',
        replace(object_key, '%', '%25'))"""
    key = regexp_replace(
        expr(escaped_path), r"(?<![^/])\.{0,2}(?![^/])", f"$0{KEY_PLACEHOLDER}"
    )
    files = objects.select(key.alias("key"), "content")
    folders = broadcast_if_small(files.select(_parent_folders("key")).distinct())
    with_collisions = files.join(folders, expr("key = folder"), "left")
    resolved_key = expr(f"if(folder IS NULL, key, key || '{KEY_PLACEHOLDER}')")
    write_files(with_collisions.withColumn("key", resolved_key), folder)


def _read_champions(
    spark: SparkSession, store: str, registry: str, data_dir: str | None
) -> DataFrame:
    """Read a store's champions, each with its expected artifact ``folder`` within the store."""
    champions = Registry(spark, data_dir, f"{store}/{registry}".rstrip("/")).champions()
    folder = concat(lit("artifacts/runs/"), "run_id")
    if "artifact" in champions.schema["model"].dataType.names:
        folder = coalesce(substr("model.artifact", lit(len(store) + 2)), folder)
    return materialize(champions.select(*CHAMPION_KEY, folder.alias("folder")))


def with_artifact_stats(champions: DataFrame, listing: DataFrame) -> DataFrame:
    """Add each champion's artifact file count, total size and the hash of its first file by key."""
    files = listing.withColumn("key", _decode_object_key("key")).select(
        "*", _parent_folders("key")
    )
    artifact_stats = files.groupBy("folder").agg(
        *alias_all(
            artifact_count="count(*)",
            artifact_bytes="sum(size_bytes)",
            artifact_sha256="min_by(sha256, key)",
        )
    )
    joined = champions.join(artifact_stats, "folder", "left").drop("folder")
    return joined.fillna(0, ["artifact_count", "artifact_bytes"])


def _require_same_files(expected: DataFrame, folder: str, message: str) -> DataFrame:
    actual = hash_folder(expected.sparkSession, folder)
    require_no_violations(diff_objects(expected, actual, ["key"]), message)
    return actual


def _require_same_champions(
    expected: DataFrame, actual: DataFrame, message: str
) -> None:
    require_no_violations(
        expected.union(actual).groupBy(*actual.columns).count().filter("count = 1"),
        message,
    )


def back_up_folder(
    spark: SparkSession,
    source: str,
    snapshot: str,
    registry: str = REGISTRY_FOLDER,
    data_dir: str | None = None,
) -> DataFrame:
    """Copy every file in ``source`` to a snapshot and return the champions with no artifact.

    ``registry`` is the registry path relative to the source, or empty if it is the source itself.
    ``data_dir`` locates the landed tables it builds on, if any. The source is never modified.
    """
    if is_complete(spark, snapshot):
        raise SnapshotError(f"{snapshot} already holds a complete backup.")
    if is_inside(spark, snapshot, source):
        raise SnapshotError("A snapshot cannot lie inside its source.")
    write_backup_status(spark, snapshot, "INCOMPLETE")
    champions = _read_champions(spark, source, registry, data_dir)
    files_dir = f"{snapshot}/files/{new_execution_id()}"
    manifest = hash_folder(spark, source, copy_to=files_dir)
    require_rows(manifest, f"There are no files at {source}.")
    missing_artifacts = (
        with_artifact_stats(champions, manifest)
        .filter("artifact_count = 0")
        .select(*CHAMPION_KEY)
    )
    source_changed_message = "The source changed during the export."
    report, *_ = run_concurrently(
        spark,
        lambda: publish(missing_artifacts, f"{snapshot}/reports/absent_artifacts"),
        lambda: _require_same_files(manifest, source, source_changed_message),
        lambda: _require_same_files(
            manifest, files_dir, "The copies differ from the manifest."
        ),
        lambda: _require_same_champions(
            champions,
            _read_champions(spark, source, registry, data_dir),
            source_changed_message,
        ),
        lambda: publish(manifest, f"{snapshot}/manifest"),
        lambda: publish(champions, f"{snapshot}/champions"),
    )
    write_backup_status(spark, snapshot, "COMPLETE")
    return report


def restore_folder(
    spark: SparkSession,
    snapshot: str,
    destination: str,
    registry: str = REGISTRY_FOLDER,
    data_dir: str | None = None,
) -> DataFrame:
    """Restore a snapshot into an empty folder and return its champions with artifact statistics."""
    if not is_complete(spark, snapshot):
        raise SnapshotError(f"The backup at {snapshot} is incomplete.")
    if FileSystem(spark, destination).names(destination):
        raise SnapshotError(f"The destination {destination} is not empty.")
    manifest, expected_champions = (
        StoredTable(spark, f"{snapshot}/{name}").read()
        for name in ("manifest", "champions")
    )
    files_dir = f"{snapshot}/files/{FileSystem(spark, snapshot).last_match(f'{snapshot}/files/*')}"
    _require_same_files(manifest, files_dir, "The backup differs from its manifest.")

    hash_folder(spark, files_dir, copy_to=destination)
    restored_files, champions = run_concurrently(
        spark,
        lambda: _require_same_files(
            manifest, destination, "The restored files differ."
        ),
        lambda: _read_champions(spark, destination, registry, data_dir),
    )
    _require_same_champions(
        expected_champions, champions, "The restored champions differ."
    )
    return with_artifact_stats(champions, restored_files)


def compare_scores(source: DataFrame, restored: DataFrame) -> DataFrame:
    """Summarize restored predictions per state and flag whether they match the source's."""
    source_scores = source.selectExpr(
        "batch_id",
        "item_no",
        "state",
        "predicted_fc AS source_fc",
        "predicted_mw AS source_mw",
    )
    within_tolerance = f"""(abs(predicted_fc - source_fc) <= {FC_TOLERANCE}
        AND abs(predicted_mw - source_mw) <= {MW_TOLERANCE}) IS TRUE"""
    joined = restored.join(
        disable_broadcast(source_scores), ["batch_id", "item_no", "state"], "full"
    )
    return joined.groupBy("state").agg(
        *alias_all(
            scored_items="count(date)",
            total_mw="sum(predicted_mw)",
            alike=f"every({within_tolerance})",
        )
    )


def store_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a file recovery drill: check that each champion is restored with matching predictions."""
    folder = new_run_folder(spark, "recovery")
    objects = filter_by_site(read_table(spark, data_dir, "lake_objects"), SOURCE_SITE)
    capacity_steps, *_ = run_concurrently(
        spark,
        lambda: read_capacity_steps(spark, data_dir),
        lambda: export_objects(objects, f"{folder}/source"),
        lambda: Registry.started_from(
            spark, data_dir, f"{folder}/source/{REGISTRY_FOLDER}"
        ),
    )
    back_up_folder(spark, f"{folder}/source", f"{folder}/snapshot")
    champions = restore_folder(spark, f"{folder}/snapshot", f"{folder}/restored")

    def open_registry(store: str) -> Registry:
        return Registry(spark, None, f"{folder}/{store}/{REGISTRY_FOLDER}")

    def run_scoring(store: str) -> DataFrame:
        requests = read_table(spark, data_dir, "scoring_requests")
        scorer = Scorer.pinned(open_registry(store), capacity_steps)
        return score_requests(requests, scorer, f"{folder}/scoring/{store}")

    scores = run_concurrently(
        spark, lambda: run_scoring("source"), lambda: run_scoring("restored")
    )
    return (
        open_registry("restored")
        .with_baseline(champions, "run_id")
        .join(compare_scores(*scores), "state", "left")
        .selectExpr(
            *CHAMPION_KEY,
            "baseline_nmae_pct",
            "artifact_count",
            "artifact_bytes",
            "artifact_sha256",
            "coalesce(scored_items, 0) AS scored_items",
            "total_mw",
            "artifact_count > 0 AND alike IS NOT FALSE AS recovered",
        )
    )
