"""Deduplicate runs of lines using winnowing (Schleimer et al., 2003).

A run qualifies once it reaches a minimum line or word count. The shortest qualifying run starting
at each line is a window, and the line with the smallest hash in that window is a fingerprint. The
selection depends only on the window's lines, so all occurrences of a run share a fingerprint. By
default a single line of any length qualifies, so every line is a fingerprint.

Occurrences are grouped by fingerprint, and each is extended backwards and forwards into every
qualifying run. Identical runs are compared with their earliest occurrence rather than pairwise,
so the cost stays linear even for a line that appears in a third of the corpus. Overlapping
matches are then merged into the full duplicate run.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from galeworks.llm.batches import map_texts
from galeworks.llm.corpus import (
    doc_key,
    unique_column_name,
    text_column,
    join_doc_results,
    replace_text,
)
from galeworks.llm.expressions import (
    spans_to_positions,
    positions_to_spans,
    remove_lines,
)
from galeworks.llm.hot_keys import with_key_aggregates
from galeworks.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

FINGERPRINTS_SCHEMA = """
    fingerprints array<struct<
        fingerprint: bigint, at: int, numbers: array<int>, hashes: array<bigint>, words: array<int>
    >>"""


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size of a run to deduplicate: at least ``lines`` lines or ``words`` words.

    The default of one line removes all duplicates. Increase ``lines`` to keep short duplicates.
    """

    lines: int = 1
    words: int = 50


def winnow_lines(text: bytes | None, threshold: RunThreshold) -> list[tuple]:
    """Return a text's fingerprints, each with the context lines that a match may extend over.

    Context lines use a second, independent hash, so a match is based on at least 126 hash bits.
    """
    lines = [line.strip() for line in (text or b"").split(b"\n")]
    line_numbers = [line_number for line_number, line in enumerate(lines) if line]
    primary_hashes = [
        xxhash.xxh3_64_intdigest(lines[line_number]) >> 1
        for line_number in line_numbers
    ]
    context_hashes = [
        xxhash.xxh3_64_intdigest(lines[line_number], 1) >> 1
        for line_number in line_numbers
    ]
    word_counts = [
        len(lines[line_number].split(None, threshold.words))
        for line_number in line_numbers
    ]
    selected = set()
    for start in range(len(line_numbers)):
        for end in range(
            start + 1, min(start + threshold.lines, len(line_numbers)) + 1
        ):
            if (
                end - start == threshold.lines
                or sum(word_counts[start:end]) >= threshold.words
            ):
                selected.add(min(range(start, end), key=primary_hashes.__getitem__))
                break
    fingerprints = []
    for line in sorted(selected):
        # Even with a one-line threshold, a two-line match is needed to cover blank lines in between.
        context = slice(
            max(0, line - threshold.lines + 1), line + max(threshold.lines, 2)
        )
        fingerprints.append(
            (
                primary_hashes[line],
                line - context.start,
                line_numbers[context],
                context_hashes[context],
                word_counts[context],
            )
        )
    return fingerprints


def _explode_fingerprints(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    def winnow_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return {"fingerprints": [winnow_lines(text, threshold) for text in texts]}

    fingerprints_df = map_texts(
        docs.select(doc_key(), text_column()),
        winnow_batch,
        FINGERPRINTS_SCHEMA,
        ["doc"],
    )
    return materialize(fingerprints_df).select("doc", inline("fingerprints"))


def _extend_matches(matched_df: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Extend each matched fingerprint to all qualifying runs that fit in a window or two lines."""
    extensions = [
        struct(lit(lookback).alias("back"), lit(length).alias("length"))
        for length in range(1, max(threshold.lines, 2) + 1)
        for lookback in range(length)
    ]
    start = col("at") - col("back")
    length = col("length")
    word_count = aggregate(
        F.slice("words", start + 1, length), lit(0), lambda acc, x: acc + x
    )
    in_bounds = (start >= 0) & (start + length <= size("numbers"))
    return (
        matched_df.select("*", inline(array(*extensions)))
        .filter(
            when(
                in_bounds, (length >= threshold.lines) | (word_count >= threshold.words)
            )
        )
        .select(
            struct("fingerprint", xxhash64(F.slice("hashes", start + 1, length))).alias(
                "run"
            ),
            struct(
                "doc",
                get("numbers", start).alias("start"),
                (get("numbers", start + length - 1) + 1).alias("end"),
            ).alias("place"),
        )
    )


def _find_repeated_lines(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return the duplicate line numbers, as ``lines``, for each document that has any."""
    count_agg = {"places": (F.sum, lit(1))}
    matched_df = with_key_aggregates(
        _explode_fingerprints(docs, threshold),
        "fingerprint",
        "doc",
        count_agg,
        col("places") > 1,
    )
    runs_df = with_key_aggregates(
        _extend_matches(materialize(matched_df), threshold),
        "run",
        "place.doc",
        count_agg | {"first": (F.min, "place")},
        col("places") > 1,
    )
    occurrence = col("place")
    earliest = col("first")
    is_duplicate = (occurrence["doc"] != earliest["doc"]) | (
        occurrence["start"] >= earliest["end"]
    )
    by_document = (
        runs_df.filter(is_duplicate).select("place.*").distinct().groupBy("doc")
    )
    return by_document.agg(
        spans_to_positions(collect_list(struct("start", "end"))).alias("lines")
    )


def dedupe_lines(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed_lines`` and ``removed_runs`` per row.

    A run that meets ``threshold`` is removed if the same lines appear in a document with a smaller
    ``doc_id``, or earlier in the same document without overlapping it. Lines are compared with
    surrounding whitespace stripped. Blank lines neither count towards a run nor break it, and are
    removed with a run that encloses them. ``removed_runs`` holds ``(start, end)`` line numbers in
    the original text, with ``end`` exclusive.

    Null and empty texts are returned unchanged, and long texts are not truncated. Duplicate rows
    are treated as one document and are not deduplicated against each other.
    """
    removed_lines = coalesce(col("found.lines"), array())
    joined_df = join_doc_results(
        docs.select("doc_id", "text"), _find_repeated_lines(docs, threshold), "found"
    )
    return joined_df.select(
        "doc_id",
        remove_lines(col("text"), removed_lines).alias("text"),
        size(removed_lines).cast("bigint").alias("n_removed_lines"),
        positions_to_spans(removed_lines).alias("removed_runs"),
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedupe_lines`, preserving all columns.

    Documents left blank by deduplication are dropped; those already null or blank are kept.
    """
    result_col = unique_column_name(docs, "found")
    joined_df = join_doc_results(
        docs, _find_repeated_lines(docs, threshold), result_col
    )
    cleaned_df = replace_text(
        joined_df, remove_lines(col("text"), col(result_col)["lines"])
    )
    return cleaned_df.filter(col(result_col).isNull() | col("text").rlike(r"\S")).drop(
        result_col
    )
