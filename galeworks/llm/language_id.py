"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of +1 and -1 bits, and each bit has its own logistic classifier over
hashed byte n-grams. Loss-weighted decoding (Escalera et al., 2010) picks the codeword with the
lowest logistic loss, weighting each bit by its classifier's accuracy for that language. A text
is ambiguous if the runner-up has nearly the same loss.

The classifiers are fitted on a bounded sample; prediction runs on full texts without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from galeworks.errors import DataQualityError
from galeworks.llm.batches import (
    Words,
    sizes_to_offsets,
    iter_chunk_slices,
    offsets_to_segment_ids,
    segment_sums,
    factorize_rows,
    to_bytes,
)
from galeworks.llm.corpus import text_column
from galeworks.runtime import register_pickle_by_value, create_small_df

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 500
HASH_BITS = 17
NGRAM_BYTES = 4
SNIPPET_CHARS = 120
PASSAGE_WORDS = 16
MAX_MARGIN = 3.0
BYTES_PER_BATCH = 1 << 14
SNIPPETS_PER_BATCH = 256
EPOCHS = 2
LEARNING_RATE = 0.3
SPACE = ord(" ")
# Fibonacci hashing: an odd multiplier near 2^32 divided by the golden ratio mixes bits well.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
LETTER_MASK = np.array(
    [value > 127 or bytes([value]).isalpha() for value in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``codes`` (codewords) and ``trust`` (per-bit decoding weights) have one row per language;
    ``weights`` has one row per n-gram hash bucket.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def distances(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted loss between each text's predicted bits and each codeword."""
        margins = _compute_margins(self.weights, texts)
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        is_set = self.codes > 0
        return (
            positive_loss @ (self.trust * is_set).T
            + negative_loss @ (self.trust * ~is_set).T
        )


def build_codewords(n_languages: int, seed: int = 1) -> np.ndarray:
    """Build an exhaustive code for up to seven languages, or pick the best of 200 random codes."""
    if n_languages <= 7:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    candidates = np.random.default_rng(seed).choice(
        [-1.0, 1.0], (200, n_languages, n_bits)
    )
    pair_indices = np.triu_indices(n_languages, 1)
    return min(candidates, key=lambda code: (code @ code.T)[pair_indices].max()).astype(
        int
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, keeping only the first occurrence of a bigram per text."""
    words = Words.split(pc.utf8_lower(texts), LETTER_MASK)
    text_ids = offsets_to_segment_ids(words.bounds)
    prev_codes = np.where(
        np.diff(text_ids, prepend=-1) > 0, -1, np.roll(words.codes, 1)
    )
    bigram_ids = factorize_rows(
        np.column_stack([text_ids, prev_codes, words.codes]).astype(np.int32)
    )
    is_first = np.zeros(len(bigram_ids), bool)
    is_first[np.unique(bigram_ids, return_index=True)[1]] = True
    return Words(
        words.codes[is_first],
        words.lexicon,
        sizes_to_offsets(segment_sums(is_first, words.bounds)),
    )


class _ByteNgrams:
    """Byte n-grams of space-padded words, packed as the four bytes ending at each position."""

    def __init__(self, lexicon: pa.Array) -> None:
        data, offsets = to_bytes(lexicon)
        shifted = np.insert(data, offsets[1:], SPACE)
        self.bounds = offsets + np.arange(len(offsets))
        self.endings = shifted.astype(np.uint32)
        self.sizes = np.diff(self.bounds)
        for lag in range(1, NGRAM_BYTES):
            shifted = np.roll(shifted, 1)
            shifted[self.bounds[:-1]] = SPACE
            self.endings |= shifted.astype(np.uint32) << 8 * lag

    def cells(self, positions: slice = slice(None)) -> np.ndarray:
        """Return the hash bucket of each n-gram, with one row per n-gram length."""
        masks = np.array(
            [[(1 << 8 * size) - 1] for size in range(1, NGRAM_BYTES + 1)], np.uint32
        )
        return (
            (self.endings[positions] & masks) * HASH_MULTIPLIER >> 32 - HASH_BITS
        ).astype(np.intp)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the n-gram weights per word and classifier."""
        sums = np.zeros((len(self.sizes), weights.shape[1]))
        for start in range(0, len(self.endings), BYTES_PER_BATCH):
            byte_weights = weights.take(
                self.cells(slice(start, start + BYTES_PER_BATCH)), axis=0
            ).sum(0)
            first, last = (
                np.searchsorted(
                    self.bounds, [start, start + len(byte_weights) - 1], "right"
                )
                - 1
            )
            batch_offsets = np.clip(
                self.bounds[first : last + 2] - start, 0, len(byte_weights)
            )
            sums[first : last + 1] += segment_sums(byte_weights, batch_offsets)
        return sums

    def scales(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the 1/sqrt(length) factor that scales each segment's weight sum to log-odds."""
        return (
            1
            / np.sqrt(np.maximum(segment_sums(self.sizes[codes], offsets), 1))[:, None]
        )

    def log_odds(
        self, weights: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each classifier's log-odds for each segment of words."""
        return segment_sums(self.sums(weights)[codes], offsets) * self.scales(
            codes, offsets
        )


def _compute_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute each classifier's margin per text as a mean over passages, weighted by word count.

    Passage margins are clipped to ``MAX_MARGIN``, so a mixed-language text is assigned its
    majority language rather than the one that is easiest to recognise.
    """
    words = _tokenize(texts)
    positions = np.arange(len(words.codes)) - np.repeat(words.bounds[:-1], words.sizes)
    passage_offsets = np.append(
        np.flatnonzero(positions % PASSAGE_WORDS == 0), len(positions)
    )
    logits = _ByteNgrams(words.lexicon).log_odds(weights, words.codes, passage_offsets)
    weighted_margins = (
        logits.clip(-MAX_MARGIN, MAX_MARGIN) * np.diff(passage_offsets)[:, None]
    )
    totals = segment_sums(
        weighted_margins, np.searchsorted(passage_offsets, words.bounds)
    )
    return totals / np.maximum(words.sizes, 1)[:, None]


def _fit_bit_classifiers(snippets: pa.Array, targets: np.ndarray) -> np.ndarray:
    """Fit one logistic classifier per column of ``targets`` using AdaGrad."""
    weights = np.zeros((1 << HASH_BITS, targets.shape[1]), np.float32)
    grad_sq_sums = np.ones_like(weights)
    for start in [*range(0, len(snippets), SNIPPETS_PER_BATCH)] * EPOCHS:
        batch = slice(start, start + SNIPPETS_PER_BATCH)
        words = _tokenize(snippets[batch])
        ngrams = _ByteNgrams(words.lexicon)
        logits = ngrams.log_odds(weights, words.codes, words.bounds)
        error_probs = np.exp(-np.logaddexp(0, targets[batch] * logits))
        grads = targets[batch] * error_probs * ngrams.scales(words.codes, words.bounds)
        buckets, bucket_indices = np.unique(ngrams.cells().ravel(), return_inverse=True)
        for bit, snippet_grad in enumerate(grads.T):
            word_grad = np.bincount(words.codes, np.repeat(snippet_grad, words.sizes))
            grad = np.bincount(
                bucket_indices, np.tile(np.repeat(word_grad, ngrams.sizes), NGRAM_BYTES)
            )
            grad_sq_sums[buckets, bit] += grad * grad
            weights[buckets, bit] += (
                LEARNING_RATE * grad / np.sqrt(grad_sq_sums[buckets, bit])
            )
    return weights


def _sample_snippets(
    labelled_df: DataFrame, sample_rows: int, sample_snippets: int
) -> pa.Table:
    """Sample snippets by lowest hash, with an equal quota per language, and sort them by hash."""
    lang_counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise DataQualityError(f"The labels name more than {MAX_LANGUAGES} languages.")
    row_quota, snippet_quota = (
        max(1, n // max(1, len(lang_counts))) for n in (sample_rows, sample_snippets)
    )

    # Pre-filter by hash to several times the quota, to avoid ranking every row of a language.
    fractions = [
        {"lang": lang, "share": (4 * row_quota + 100) / count}
        for lang, count in lang_counts
    ]
    fractions = create_small_df(
        labelled_df.sparkSession, fractions, "lang string, share double"
    )
    is_sampled = pmod(xxhash64("doc_id", "text"), lit(1 << 53)) / (1 << 53) < col(
        "share"
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("text"), "text")
    )
    snippets = regexp_extract_all(
        "text", lit(rf"(?s)\p{{L}}.{{0,{SNIPPET_CHARS - 1}}}"), 0
    )
    return (
        labelled_df.join(broadcast(fractions), "lang")
        .filter(is_sampled)
        .select("lang", text_column())
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= row_quota)
        .select("lang", explode(snippets).alias("text"))
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= snippet_quota)
        .withColumn("order", xxhash64("lang", "rank"))
        .toArrow()
        .sort_by("order")
    )


def fit_language_model(
    docs: DataFrame, sample_rows: int = 4000, sample_snippets: int = 16000
) -> LanguageModel:
    """Fit a model on the rows where both ``text`` and ``lang`` are non-null.

    At most ``sample_rows`` distinct texts are split into snippets of 120 characters, and at most
    ``sample_snippets`` distinct snippets are used; both limits are divided equally among the
    languages. Every eighth snippet is held out to estimate each bit's accuracy per language.
    """
    labelled_df = docs.filter(col("lang").isNotNull() & col("text").isNotNull())
    sample = _sample_snippets(
        labelled_df.select("doc_id", "text", "lang"), sample_rows, sample_snippets
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    codewords = build_codewords(len(languages))
    texts = sample["text"].combine_chunks()
    is_holdout = sample["rank"].to_numpy() % 8 == 0
    weights = _fit_bit_classifiers(
        texts.filter(~is_holdout), codewords[labels[~is_holdout]]
    )
    correct_counts = np.ones(codewords.shape)
    is_correct = (
        _compute_margins(weights, texts.filter(is_holdout))
        * codewords[labels[is_holdout]]
        > 0
    )
    np.add.at(correct_counts, labels[is_holdout], is_correct)
    bit_weights = (
        codewords.shape[1] * correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(tuple(languages), codewords, weights, bit_weights)


def _decode(model: LanguageModel, texts: pa.Array, min_odds: float) -> pa.StructArray:
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(model.languages)
    # Pad with two very large sentinel distances so a nearest codeword and a runner-up always exist.
    distances = np.pad(model.distances(texts), ((0, 0), (0, 2)), constant_values=1e9)
    sorted_distances = np.sort(distances, axis=1)
    lang_indices = np.where(is_scorable, distances.argmin(axis=1), len(model.languages))
    return pa.StructArray.from_arrays(
        [
            pa.array([*model.languages, UNDETERMINED]).take(lang_indices),
            pa.array(
                is_scorable
                / np.exp(sorted_distances[:, :1] - sorted_distances).sum(axis=1)
            ),
            pa.array(
                is_scorable
                & (sorted_distances[:, 1] - sorted_distances[:, 0] < math.log(min_odds))
            ),
            has_letter,
        ],
        ["lang_pred", "score", "ambiguous", "has_letter"],
    )


def _prediction_column(model: LanguageModel, min_odds: float) -> Column:
    @arrow_udf("lang_pred string, score double, ambiguous boolean, has_letter boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode(model, texts[chunk], min_odds)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return predict(text_column())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_odds: float = 3.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous`` for each row.

    Predictions use only the text, without truncation. A text is ambiguous unless the nearest
    codeword is at least ``min_odds`` times as likely as the runner-up; exact ties are broken by
    language name. A text that is null or has no letters is ``und`` with score 0, as is every text
    if the model has no languages.
    """
    predictions_df = docs.select(
        "doc_id", _prediction_column(model, min_odds).alias("found")
    )
    return predictions_df.select(
        "doc_id", "found.lang_pred", "found.score", "found.ambiguous"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_odds: float = 3.0
) -> DataFrame:
    """Keep the rows whose text contains a letter and is not ambiguous, preserving all columns.

    Existing labels are unchanged. A model with no languages never marks a text as ambiguous.
    """
    prediction = _prediction_column(model, min_odds)
    return docs.filter(prediction["has_letter"] & ~prediction["ambiguous"])
