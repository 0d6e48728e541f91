"""Document quality rules and boilerplate detection based on per-host line frequency.

Texts are read once and reduced to a few counts and one hash per line. Only those are shuffled to
evaluate the rules.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from galeworks.llm.batches import (
    NON_WHITESPACE_MASK,
    Words,
    map_texts,
    offsets_to_segment_ids,
    segment_sums,
    factorize_rows,
    to_bytes,
)
from galeworks.llm.corpus import doc_key, unique_column_name, text_column, replace_text
from galeworks.llm.expressions import remove_lines
from galeworks.llm.hot_keys import with_key_aggregates
from galeworks.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOL_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
CHAR_START_MASK = NON_WHITESPACE_MASK & (np.arange(256) >> 6 != 2)
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
PUNCTUATION = string.punctuation.encode()

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINES_SCHEMA = "lines array<struct<hash: bigint, numbers: array<int>, words: bigint>>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and filtering low-quality documents.

    A line is boilerplate for a host if it appears in more than ``max_documents`` of the host's
    documents, or in at least ``min_documents`` that make up more than ``max_share`` of them.
    """

    max_documents: int = 20
    min_documents: int = 3
    max_share: float = 0.1
    min_words: int = 50
    max_repeated_share: float = 0.5
    max_removed_share: float = 0.5


def _count_repeated_ngram_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Per text, the words inside any window that the text holds more than once."""
    ngrams, offsets = words.windows(ngram_size)
    text_ids = offsets_to_segment_ids(offsets)
    ngram_ids = factorize_rows(np.column_stack([ngrams, text_ids.astype(np.int32)]))
    repeated_indices = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    starts = repeated_indices + (words.bounds - offsets)[text_ids[repeated_indices]]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(ngram_size)] = True
    return segment_sums(is_covered, words.bounds)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _normalised_lines(lowered: bytes) -> list[tuple[int, list[int], int]]:
    """Return the hash, line numbers and total word count of each distinct normalised line."""
    line_numbers, word_counts = {}, {}
    for line_number, line in enumerate(lowered.split(b"\n")):
        if tokens := line.split():
            normalised = line.translate(DIGITS_TO_ZERO, PUNCTUATION).split() or tokens
            digest = xxhash.xxh3_64_intdigest(b" ".join(normalised)) >> 1
            line_numbers.setdefault(digest, []).append(line_number)
            word_counts[digest] = word_counts.get(digest, 0) + len(tokens)
    return [
        (digest, line_numbers[digest], word_counts[digest]) for digest in line_numbers
    ]


def _profile_texts(rows: pa.RecordBatch) -> dict:
    texts = rows["text"].fill_null("")
    data, offsets = to_bytes(texts)
    words = Words.split(texts)
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return {
        "n_words": words.sizes,
        "word_chars": segment_sums(CHAR_START_MASK.take(data), offsets),
        "n_symbols": segment_sums(SYMBOL_MASK.take(data), offsets),
        "n_dup_lines": list(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "lines": list(map(_normalised_lines, lowered)),
    }


def _page_key(host_col: str) -> Column:
    """Build a (host, document) join key. It is never null, so rows with a null host still join."""
    return struct(xxhash64(host_col).alias("host"), doc_key()).alias("page")


def _find_boilerplate(profiles_df: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and word count for each page that has boilerplate."""
    pages_df = materialize(profiles_df.select("page", "page.host", "lines").distinct())
    host_counts_df = with_key_aggregates(
        pages_df, "host", "page", {"at_host": (F.sum, lit(1))}
    )
    lines_df = materialize(host_counts_df).select(
        "page", "host", "at_host", inline("lines")
    )
    line_counts_df = with_key_aggregates(
        lines_df.withColumn("hash", xxhash64("host", "hash")),
        "hash",
        "page",
        {"holders": (F.sum, lit(1))},
        col("holders") >= min(limits.min_documents, limits.max_documents + 1),
    )
    max_doc_frequency = least(
        lit(limits.max_documents), limits.max_share * col("at_host")
    )
    return (
        line_counts_df.filter(col("holders") > max_doc_frequency)
        .groupBy("page")
        .agg(
            sort_array(flatten(collect_list("numbers"))).alias("removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _evaluate_quality_rules(
    docs: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    schema = ", ".join([*(f"{name} bigint" for name in COUNT_COLUMNS), LINES_SCHEMA])
    texts_df = docs.select(_page_key(host_col), text_column())
    profiles_df = materialize(map_texts(texts_df, _profile_texts, schema, ["page"]))
    n_words = col("n_words")
    n_removed_words = coalesce("n_removed_words", lit(0))
    is_repetitive = col("n_repeat_words") > limits.max_repeated_share * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    exceeds_removal_limit = n_removed_words > limits.max_removed_share * n_words
    return profiles_df.join(
        _find_boilerplate(profiles_df, limits), "page", "left"
    ).select(
        "page",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        exceeds_removal_limit.alias("depleted"),
        n_removed_words.alias("n_removed_words"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )


def assess_document_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, full-text counts, boilerplate lines and quality flags for each row.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in repeated
    trigrams). ``base_failed`` is set if the text is too short or too repetitive.

    Lines are compared after lowercasing, mapping digits to 0, and stripping ASCII punctuation and
    extra whitespace. ``removed_lines`` holds the zero-based boilerplate line numbers. ``depleted``
    is set if those lines hold too large a share of the words, and ``kept`` if neither flag is set.

    Null and empty texts have zero counts and fail. Rows with a null host are grouped as one host.
    Duplicate rows count as one document, and a line counts at most once per document.
    """
    return (
        _evaluate_quality_rules(docs, host_col, limits)
        .select("page.doc.doc_id", "*")
        .drop("page")
    )


def clean_documents(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_document_quality`, with boilerplate lines removed."""
    result_col = unique_column_name(docs, "verdict")
    passed_df = (
        _evaluate_quality_rules(docs, host_col, limits)
        .filter("kept")
        .select("page", "removed_lines")
        .distinct()
    )
    results_df = passed_df.select(struct("*").alias(result_col)).hint("shuffle_hash")
    joined_df = docs.join(results_df, _page_key(host_col) == col(result_col)["page"])
    return replace_text(
        joined_df, remove_lines(col("text"), col(result_col)["removed_lines"])
    ).drop(result_col)
