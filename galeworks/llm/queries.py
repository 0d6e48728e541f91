"""Queries that run each corpus operator with default settings on the tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from galeworks.llm.chat_format import format_conversations
from galeworks.llm.corpus import read_corpus
from galeworks.llm.decontamination import find_contamination
from galeworks.llm.jaccard_join import cluster_near_duplicates
from galeworks.llm.language_id import fit_language_model, identify_languages
from galeworks.llm.license_scan import find_licenses
from galeworks.llm.line_dedup import dedupe_lines
from galeworks.llm.line_frequency import assess_document_quality
from galeworks.llm.piece_sampling import encode, load_vocabulary
from galeworks.llm.pseudo_likelihood import fit_masked_model, score_documents

__all__ = [
    "chat_format",
    "decontamination",
    "jaccard_join",
    "language_id",
    "license_scan",
    "line_dedup",
    "masked_lm_scores",
    "quality_rules",
    "sampled_pieces",
]

# DuckDB reference query for ``decontamination``, using an exhaustive sliding window.
CONTAMINATION_SQL = r"""
WITH words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), windows AS (
    SELECT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS wording
    FROM (SELECT *, least(len(words), 10) AS size FROM words WHERE item_id IS NOT NULL),
        unnest(range(1, len(words) - size + 2)) AS starts(start)
    WHERE size > 0
), places AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS wording
    FROM words, (SELECT DISTINCT size FROM windows)
    WHERE item_id IS NULL
), hits AS (
    SELECT
        doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM places JOIN windows USING (size, wording)
    )
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
"""


def _join_as_csv(items: Column, format_item: Callable[[Column], Column]) -> Column:
    return array_join(transform(items, format_item), ",")


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a model trained on the whole corpus."""
    docs = read_corpus(spark, data_dir)
    return score_documents(docs, fit_masked_model(docs))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, boilerplate and quality verdict, using ``source`` as host."""
    assessed_df = assess_document_quality(read_corpus(spark, data_dir))
    n_removed = size("removed_lines").cast("bigint")
    return assessed_df.withColumn("n_removed_lines", n_removed).drop("removed_lines")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    contamination_df = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    n_hit = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        n_hit.cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as sampled SentencePiece ids, with a round-trip check."""
    return encode(read_corpus(spark, data_dir), load_vocabulary())


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the repairs made to get valid roles."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions (the base matches) and all matched labels.

    ``score`` is ``n / (n + 3)``, where ``n`` is the number of exact words in the best match: 0 for
    no match, 0.4 for a two-word mention and nearly 1 for a full license text.
    """

    def join_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    mentions = F.filter("matches", lambda match: match["is_mention"])
    max_exact_words = coalesce(array_max("matches.exact_words"), lit(0))
    return find_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        join_labels(mentions).alias("base_labels"),
        join_labels(col("matches")).alias("labels"),
        (max_exact_words / (max_exact_words + 3)).alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document."""
    return dedupe_lines(read_corpus(spark, data_dir))
