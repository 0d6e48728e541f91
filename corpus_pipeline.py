"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, whatever
their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from galeworks.llm.corpus import read_corpus
from galeworks.llm.decontamination import drop_contaminated
from galeworks.llm.jaccard_join import drop_near_duplicates
from galeworks.llm.language_id import drop_unidentified, fit_language_model
from galeworks.llm.line_dedup import drop_repeated_lines
from galeworks.llm.piece_sampling import encode, load_vocabulary
from galeworks.runtime import new_run_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts with no clear language.

    Null and blank texts are dropped. Nulls in other columns and duplicate rows have no effect.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of lines, and drop documents that become empty as a result.

    Each span is kept in the document with the smallest ``doc_id`` (nulls last). Null and blank
    texts and duplicate rows are retained.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near duplicates.

    The document with the smallest ``doc_id`` (nulls last) is kept. Null and blank texts are
    retained, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the ``benchmark`` table in ``sf_dir``.

    Null and blank texts are retained. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as sampled SentencePiece ids and check that they round-trip.

    Null text yields null ids and empty text yields no ids. Duplicate rows get identical ids.
    """
    return encode(docs, load_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sampled_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet in the shared directory."""
    run_dir = new_run_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
