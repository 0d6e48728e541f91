"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003).

The minimum of every ``w`` consecutive ``k``-gram hashes is selected as a fingerprint, so two texts
that share ``w + k - 1`` consecutive words also share a fingerprint within those words. Each matching
fingerprint is expanded to the benchmark windows that contain it, and the windows are then joined
on their text. Hashes only generate candidates; matches are verified against the actual words.

The corpus is scanned once and full document text is never shuffled. A fixed-size Bloom filter of
the benchmark fingerprints discards nearly all document fingerprints during the scan, and the rest
carry only a few context words into the join. Item IDs are joined after a window is verified, which
avoids a many-to-many join on phrases common to many items and documents. All steps use Spark SQL.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from galeworks.llm.corpus import doc_key, exclude_documents
from galeworks.llm.expressions import (
    bind_once,
    index_range,
    spans_to_positions,
    lowercase_words,
    positions_to_spans,
)
from galeworks.llm.hot_keys import join_salted
from galeworks.runtime import materialize

SPAN_WORDS = 10
NGRAM_WORDS = 5
BLOOM_FILTER_CELLS = 1 << 21
POSITION_MASK = (1 << 30) - 1


def _map_sliding_windows(
    values: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func(start, *elements)`` to each sliding window of ``width`` values, without slicing."""

    def map_windows(array: Column) -> Column:
        return transform(
            index_range(size(array) - width + 1),
            lambda start: func(
                start, *(get(array, start + offset) for offset in range(width))
            ),
        )

    return bind_once(values, map_windows)


def winnow(words: Column, ngram_size: int, guarantee_threshold: int) -> Column:
    """Select fingerprint positions so that any ``guarantee_threshold`` consecutive words contain one.

    Each n-gram's position is packed into the low bits of its hash, so the minimum of a window
    identifies its n-gram and ties resolve to the leftmost one.
    """

    def hash_with_position(start: Column, *hashes: Column) -> Column:
        return xxhash64(*hashes).bitwiseAND(~POSITION_MASK).bitwiseOR(start)

    window_size = guarantee_threshold - ngram_size + 1
    ngram_hashes = _map_sliding_windows(
        transform(words, lambda word: xxhash64(word)), ngram_size, hash_with_position
    )
    minima = (
        _map_sliding_windows(
            ngram_hashes, window_size, lambda _, *hashes: least(*hashes)
        )
        if window_size > 1
        else ngram_hashes
    )
    return transform(
        array_distinct(minima),
        lambda min_hash: struct(
            min_hash.bitwiseAND(POSITION_MASK).cast("int").alias("start"),
            lit(ngram_size).alias("gram"),
        ),
    )


def _explode_fingerprints(texts: DataFrame, guarantees: dict[int, int]) -> DataFrame:
    """Explode ``words`` to one row per fingerprint, indexed by ``nth``; texts with none keep one row."""
    fingerprint_positions = concat(
        *(winnow(col("words"), *scheme) for scheme in sorted(guarantees.items()))
    )
    return (
        texts.withColumn("picks", fingerprint_positions)
        .select(*texts.columns, posexplode_outer("picks").alias("nth", "pick"))
        .select(*texts.columns, "nth", "pick.*")
        .withColumn(
            "fingerprint", xxhash64(F.slice("words", col("start") + 1, col("gram")))
        )
    )


def _bloom_filter_address() -> tuple[Column, Column]:
    """Return a fingerprint's Bloom filter cell index and its two-bit mask within that cell."""
    bitmask = expr(
        "shiftleft(1L, int(shiftrightunsigned(fingerprint, 58)))"
        " | shiftleft(1L, int(shiftrightunsigned(fingerprint, 52) & 63))"
    )
    return pmod("fingerprint", lit(BLOOM_FILTER_CELLS)), bitmask


def _window_text(first: Column) -> Column:
    """Concatenate ``needed`` words, starting at position ``first``, into a space-separated string."""
    return array_join(F.slice("words", first + 1, col("needed")), " ").alias("wording")


class BenchmarkIndex(NamedTuple):
    """Benchmark ``windows`` and the winnowing guarantee threshold for each n-gram size.

    Each window has one row per fingerprint it contains and starts ``back`` words before that
    fingerprint.
    """

    windows: DataFrame
    guarantees: dict[int, int]
    span_words: int


def _build_index(
    benchmark: DataFrame, span_words: int, ngram_words: int
) -> BenchmarkIndex:
    if not 1 <= ngram_words <= span_words:
        raise ValueError("A gram needs at least one word, and no more than a span.")
    start = col("start")
    window_length = col("needed")
    items = materialize(
        benchmark.select(
            coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
            lowercase_words(col("text")).alias("words"),
        ).withColumn("needed", least(size("words"), lit(span_words)))
    ).filter(window_length > 0)

    # Short items need shorter n-grams and windows: one scheme per n-gram size, up to ngram_words.
    item_ngram_size = least(window_length, lit(ngram_words))
    schemes = items.groupBy(item_ngram_size).agg(F.min(window_length)).collect()
    guarantees = dict(map(tuple, schemes)) or {ngram_words: span_words}
    offsets = sequence(
        greatest(start + window_length - size("words"), lit(0)),
        least(start, window_length - item_ngram_size),
    )
    windows = (
        _explode_fingerprints(items, guarantees)
        .filter(col("gram") == item_ngram_size)
        .withColumn("back", explode(offsets))
        .select(
            "fingerprint",
            "back",
            "needed",
            "item_id",
            _window_text(start - col("back")),
        )
    )
    return BenchmarkIndex(materialize(windows), guarantees, span_words)


def _prefilter_fingerprints(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the fingerprints that pass the Bloom filter, plus ``n_words`` once per input row.

    ``words`` is set only for passing fingerprints. It holds all the context a window around the
    fingerprint could cover, with the fingerprint's own n-gram starting at offset ``at``.
    """
    cell, bitmask = _bloom_filter_address()
    bloom_filter = index.windows.groupBy(cell.alias("cell")).agg(
        bit_or(bitmask).alias("set_bits")
    )
    is_candidate = col("nth").isNotNull() & col("set_bits").bitwiseAND(
        bitmask
    ).eqNullSafe(bitmask)
    is_first_row = coalesce("nth", lit(0)) == 0
    context_offset = least(index.span_words - col("gram"), "start")
    context_words = F.slice(
        "words", col("start") - context_offset + 1, context_offset + index.span_words
    )
    tokenized_docs = docs.select(doc_key(), lowercase_words(col("text")).alias("words"))
    return materialize(
        _explode_fingerprints(tokenized_docs, index.guarantees)
        .join(broadcast(bloom_filter), cell == col("cell"), "left")
        .filter(is_first_row | is_candidate)
        .select(
            "doc",
            when(is_first_row, size("words").cast("bigint")).alias("n_words"),
            "fingerprint",
            "start",
            context_offset.alias("at"),
            when(is_candidate, context_words).alias("words"),
        )
    )


def _find_window_matches(candidates: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the ``wording`` and ``span`` of each benchmark window that occurs in a ``doc``.

    A fingerprint is expanded once per distinct offset and length, regardless of how many
    benchmark items contain it.
    """
    offset = col("back")
    window_length = col("needed")
    start_in_context = col("at") - offset
    start_in_doc = col("start") - offset
    span = struct(
        start_in_doc.alias("start"), (start_in_doc + window_length).alias("end")
    )
    window_extents = index.windows.select("fingerprint", "back", "needed").distinct()
    candidate_windows = (
        join_salted(
            candidates.filter(col("words").isNotNull()),
            window_extents,
            "fingerprint",
            "doc",
        )
        .filter(
            (start_in_context >= 0)
            & (start_in_context + window_length <= size("words"))
        )
        .select("doc", _window_text(start_in_context), span.alias("span"))
    )
    benchmark_texts = index.windows.select("wording").distinct()
    return join_salted(
        materialize(candidate_windows), benchmark_texts, "wording", "doc"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = SPAN_WORDS,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, contaminated ``spans`` and matching ``item_ids`` for each row.

    A word is contaminated if it is part of a match of ``span_words`` consecutive words from a
    benchmark item, or of an entire item shorter than that. Matching ignores ASCII case and
    punctuation. ``spans`` are the maximal ``(start, end)`` runs of contaminated words, zero-based
    and end-exclusive. ``item_ids`` are sorted as strings. ``ngram_words`` affects only performance.

    Null and empty texts in either table have no words, and long texts are not truncated. A null
    ``item_id`` is reported as the empty string, and ``item_ids`` are deduplicated.
    """
    index = _build_index(benchmark, span_words, ngram_words)
    candidates = _prefilter_fingerprints(docs, index)
    matches = materialize(_find_window_matches(candidates, index))
    matched_positions = matches.groupBy("doc").agg(
        spans_to_positions(collect_set("span")).alias("positions")
    )
    window_items = index.windows.select("wording", "item_id").distinct()
    matched_items = (
        join_salted(
            matches.select("doc", "wording").distinct(), window_items, "wording", "doc"
        )
        .groupBy("doc")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    word_counts = candidates.filter(col("n_words").isNotNull()).select("doc", "n_words")
    return word_counts.join(
        matched_positions.join(matched_items, "doc"), "doc", "left"
    ).select(
        "doc.doc_id",
        "n_words",
        positions_to_spans(coalesce("positions", F.array())).alias("spans"),
        coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = SPAN_WORDS,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    index = _build_index(benchmark, span_words, ngram_words)
    return exclude_documents(
        docs,
        _find_window_matches(_prefilter_fingerprints(docs, index), index)
        .select("doc")
        .distinct(),
    )
