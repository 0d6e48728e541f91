"""Operations on the object store table: filtering, CSV parsing, checksums and comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, split

from galeworks.functions import first_matching_label, alias_all
from galeworks.functions.text import non_empty_lines
from galeworks.sources.landed import read_table

OBJECT_KEY = ["bucket", "object_key"]
SOURCE_SITE, RESTORED_SITE = "source", "restored"


def filter_by_site(objects: DataFrame, site: str) -> DataFrame:
    """Return the objects of the given site, without the ``site`` column."""
    return objects.filter(col("site") == site).drop("site")


def filter_lake_files(objects: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Return the objects in the source store's lake bucket with the given key prefix and suffix."""
    key = col("object_key")
    lake_objects = filter_by_site(objects, SOURCE_SITE).filter("bucket = 'lake'")
    return lake_objects.filter(key.startswith(prefix) & key.endswith(suffix))


def explode_csv_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per data line, with ``header`` and ``fields`` arrays.

    A file with no data lines yields a single row with null ``fields``.
    """
    with_header = files.withColumn("lines", non_empty_lines("content")).selectExpr(
        "*", "coalesce(split(get(lines, 0), ','), array()) AS header"
    )
    lines = with_header.selectExpr(
        "*", "explode_outer(slice(lines, 2, size(lines))) AS line"
    )
    return lines.withColumn("fields", split("line", ",")).drop(
        "content", "lines", "line"
    )


def csv_field(name: str) -> Column:
    """Look up a field by header name; null if it is missing from the header or the line."""
    return get("fields", array_position("header", name).cast("int") - 1)


def fingerprints(objects: DataFrame) -> DataFrame:
    """Replace ``content`` with its size and SHA-256 to avoid shuffling the raw bytes."""
    hashed = objects.selectExpr(
        "*", "bigint(length(content)) AS size_bytes", "sha2(content, 256) AS sha256"
    )
    return hashed.drop("content")


def diff_objects(
    source: DataFrame, restored: DataFrame, join_keys: Sequence[str] = tuple(OBJECT_KEY)
) -> DataFrame:
    """Return missing, extra and changed objects, with the mismatch type in ``problem``."""

    def prefix_columns(listing: DataFrame, prefix: str) -> DataFrame:
        return listing.selectExpr(
            *join_keys, f"size_bytes AS {prefix}_bytes", f"sha256 AS {prefix}_sha256"
        )

    problem = first_matching_label(
        MISSING="restored_bytes IS NULL",
        EXTRA="source_bytes IS NULL",
        SIZE_CHANGED="source_bytes != restored_bytes",
        CONTENT_CHANGED="source_sha256 != restored_sha256",
    )
    joined = prefix_columns(source, "source").join(
        prefix_columns(restored, "restored"), list(join_keys), "full"
    )
    return joined.select(
        *join_keys,
        problem.alias("problem"),
        "source_bytes",
        "restored_bytes",
        "source_sha256",
        "restored_sha256",
    ).filter("problem IS NOT NULL")


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count, total size and largest object size per site and bucket."""
    aggregates = alias_all(
        object_count="count(*)",
        total_bytes="sum(length(content))",
        largest_bytes="bigint(max(length(content)))",
    )
    return (
        read_table(spark, data_dir, "lake_objects")
        .groupBy("site", "bucket")
        .agg(*aggregates)
    )


def lake_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every object that is missing, extra or changed in the restored store."""
    listing = fingerprints(read_table(spark, data_dir, "lake_objects"))
    return diff_objects(
        filter_by_site(listing, SOURCE_SITE), filter_by_site(listing, RESTORED_SITE)
    )
