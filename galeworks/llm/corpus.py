"""Helpers for reading corpus tables and joining per-document results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    length,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from galeworks.sources.landed import table_path

DOC_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, digest: bigint>"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def text_column() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def doc_key() -> Column:
    """Build a non-null document key that sorts by ID and distinguishes texts with the same ID."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("digest"),
    ).alias("doc")


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def join_doc_results(docs: DataFrame, results: DataFrame, result_col: str) -> DataFrame:
    """Left join ``results`` to ``docs`` as the struct column ``result_col``, null if unmatched.

    The shuffle hash join holds only the narrow results in memory and streams the documents
    without sorting them.
    """
    result_structs = results.select(struct("*").alias(result_col)).hint("shuffle_hash")
    return docs.join(result_structs, doc_key() == col(result_col)["doc"], "left")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``rejected.doc``."""
    key_col = unique_column_name(docs, "rejected")
    rejected_keys = rejected.select(col("doc").alias(key_col)).hint("shuffle_hash")
    return docs.join(rejected_keys, doc_key() == col(key_col), "left_anti")


def deduplicate_documents(docs: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per document, chosen by content hash, and add the document key as ``key_col``.

    Spark also applies the row-number limit before the shuffle, so duplicates do not cause skew.
    """
    metadata_hash = xxhash64(to_json(struct("*").dropFields("text")))
    rank_col = unique_column_name(docs, f"{key_col}_rank")
    return (
        docs.withColumns({key_col: doc_key(), rank_col: metadata_hash})
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated_docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_docs
    return updated_docs.withColumn("n_chars", length("text").cast("bigint"))
