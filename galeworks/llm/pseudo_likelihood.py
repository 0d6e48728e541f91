"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. A document's score is
the sum of these conditional log-probabilities. Words are split on whitespace, preserving case and
punctuation.

The vocabulary is open. Each frequent word has its own token. For any other word, the network
predicts the first byte and a byte-bigram model of the corpus's rare words scores the rest, so
out-of-vocabulary words are always penalized.

Counting and training cover the full corpus. Training uses parameter averaging, with each step
running on a separate subset of the documents: tasks start from the same weights, run gradient
descent on bounded-size shards, and Spark averages their weight deltas. Only the fixed-size model
is collected to the driver.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    length,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from galeworks.llm.batches import Words, from_bytes, map_texts, segment_sums, to_bytes
from galeworks.llm.corpus import text_column
from galeworks.llm.window_network import (
    PAD_ID,
    Architecture,
    train_epoch,
    log_probabilities,
)
from galeworks.runtime import (
    materialize,
    register_pickle_by_value,
    repartition_for_compute,
)

register_pickle_by_value(__name__)

FIRST_RARE_ID = PAD_ID + 1
FIRST_WORD_ID = FIRST_RARE_ID + 256
WORD_END = ord(" ")
COUNT_CHUNK_BYTES = 1 << 22
# Weight deltas are summed as fixed-point integers in this unit, so the sum is order-independent.
WEIGHT_DELTA_RESOLUTION = 2.0**-44


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: ``steps`` averaging rounds, about ``shard_tokens`` tokens per shard."""

    steps: int = 3
    shard_tokens: int = 1_000_000
    rate: float = 0.2
    seed: int = 1


@dataclass(frozen=True)
class MaskedLanguageModel:
    """The frequent-word vocabulary, byte-bigram log-probabilities and network parameters."""

    shape: Architecture
    words: pa.Array
    spelling: np.ndarray
    weights: np.ndarray

    def tokens_of(self, lexicon: pa.Array) -> np.ndarray:
        """Map each word to its token id, falling back to its first byte's token for rare words."""
        data, offsets = to_bytes(lexicon)
        vocab_indices = pc.index_in(lexicon, self.words).fill_null(-1).to_numpy()
        fallback_ids = data[offsets[:-1]].astype(np.int32) + FIRST_RARE_ID
        return np.where(
            vocab_indices >= 0, vocab_indices + FIRST_WORD_ID, fallback_ids
        ).astype(np.uint16)

    def log_probabilities(self, words: Words) -> np.ndarray:
        """Return each word's log-probability given its left and right context."""
        tokens = self.tokens_of(words.lexicon)
        pairs, offsets = _byte_pairs(words.lexicon)
        bigram_scores = np.where(
            tokens < FIRST_WORD_ID, segment_sums(self.spelling[pairs], offsets), 0
        )
        token_scores = log_probabilities(
            self.shape, self.weights, tokens[words.codes], words.bounds
        )
        return token_scores + bigram_scores[words.codes]


def _byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of each word, terminated by ``WORD_END``, and the word offsets."""
    data, offsets = to_bytes(words)
    next_bytes = np.roll(data, -1)
    next_bytes[offsets[1:] - 1] = WORD_END
    return data.astype(np.int32) * 256 + next_bytes, offsets


def _count_words(rows: pa.RecordBatch) -> dict:
    words = Words.split(rows["text"])
    return {"text": words.lexicon, "n": np.bincount(words.codes)}


def _pair_counts(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    pairs, offsets = _byte_pairs(words)
    return np.bincount(pairs, np.repeat(counts, np.diff(offsets)), 256 * 256).astype(
        np.int64
    )


def _count_pairs(rows: pa.RecordBatch) -> dict:
    counts = _pair_counts(rows["text"], rows["n"].to_numpy())
    return {"pair": np.flatnonzero(counts), "n": counts[counts > 0]}


def _most_frequent_words(counts_df: DataFrame, top_k: int) -> pa.Table:
    """Return the ``top_k`` most frequent words, breaking ties lexicographically.

    A histogram of the counts gives a minimum count to prefilter on, so that not every partition
    has to send its local top-k to the single task that merges them.
    """
    histogram = counts_df.groupBy(length(F.bin("n")).alias("bits")).count().collect()
    min_count, n_candidates = 1, 0
    for bits, n_words in sorted(histogram, reverse=True):
        if n_candidates < top_k:
            min_count = 1 << bits - 1
            n_candidates = n_candidates + n_words
    return (
        counts_df.filter(col("n") >= min_count)
        .orderBy(desc("n"), "text")
        .limit(top_k)
        .toArrow()
    )


def _init_model_from_counts(
    texts_df: DataFrame, architecture: Architecture, seed: int
) -> tuple[MaskedLanguageModel, int]:
    """Return an untrained model initialized from corpus counts, and the corpus's word count."""
    partial_counts_df = map_texts(
        texts_df, _count_words, "text binary, n bigint", chunk_bytes=COUNT_CHUNK_BYTES
    )
    counts_df = materialize(
        partial_counts_df.groupBy("text").agg(F.sum("n").alias("n"))
    )
    top_words = _most_frequent_words(counts_df, architecture.tokens - FIRST_WORD_ID)
    words = top_words["text"].combine_chunks().cast(pa.large_binary())
    word_counts = top_words["n"].to_numpy()

    pair_counts_df = (
        map_texts(counts_df, _count_pairs, "pair bigint, n bigint")
        .groupBy("pair")
        .sum("n")
    )
    pair_counts = -_pair_counts(words, word_counts)
    np.add.at(
        pair_counts, *(column.to_numpy() for column in pair_counts_df.toArrow().columns)
    )
    pair_counts = pair_counts.reshape(256, 256)
    bigram_log_probs = np.log(
        (pair_counts + 0.1) / (pair_counts + 0.1).sum(axis=1, keepdims=True)
    ).ravel()

    # Rare words starting with a byte = its occurrences minus those that follow another byte.
    token_counts = np.zeros(architecture.tokens, np.int64)
    token_counts[FIRST_RARE_ID:FIRST_WORD_ID] = np.maximum(
        pair_counts.sum(axis=1) - pair_counts.sum(axis=0), 0
    )
    token_counts[FIRST_WORD_ID : FIRST_WORD_ID + len(words)] = word_counts
    weights = architecture.initial_weights(token_counts, seed)
    return MaskedLanguageModel(architecture, words, bigram_log_probs, weights), int(
        token_counts.sum()
    )


def _parameter_averaging_step(
    shards_df: DataFrame,
    model: MaskedLanguageModel,
    learning_rate: float,
    seed: int,
    corpus_tokens: int,
) -> MaskedLanguageModel:
    """Train on each shard independently and average the results, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        data, offsets = to_bytes(shard["tokens"].combine_chunks().sort())
        tokens = data.view(np.uint16)
        rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
        trained_weights = train_epoch(
            model.shape, model.weights, tokens, offsets // 2, learning_rate, rng
        )
        # The appended element sums to the total shard weight, which normalizes the average.
        delta = (
            np.append(trained_weights - model.weights, 1.0)
            * len(tokens)
            / corpus_tokens
        )
        quantized_delta = np.rint(delta / WEIGHT_DELTA_RESOLUTION).astype(np.int64)
        return pa.table(
            {"weight": np.arange(len(quantized_delta)), "units": quantized_delta}
        )

    grouped_shards = repartition_for_compute(shards_df, ["shard"]).groupBy("shard")
    grouped_deltas = grouped_shards.applyInArrow(
        train_shard, "weight bigint, units bigint"
    ).groupBy("weight")
    delta_sums = (
        grouped_deltas.sum("units").toArrow().sort_by("weight").column(1).to_numpy()
    )
    if not len(delta_sums):
        return model
    return replace(
        model,
        weights=model.weights + (delta_sums[:-1] / delta_sums[-1]).astype(np.float32),
    )


def fit_masked_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedLanguageModel:
    """Fit a model by counting words in all rows and training on the distinct token sequences.

    Deduplication means repeated documents are trained on once and cannot skew shard sizes. The
    result is independent of input partitioning. A corpus with no words yields a uniform model.
    """
    if not FIRST_WORD_ID < architecture.tokens <= 1 << 16:
        raise ValueError(
            f"The network needs more than {FIRST_WORD_ID} and at most 65536 tokens."
        )
    texts_df = docs.select(text_column())
    initial_model, corpus_tokens = _init_model_from_counts(
        texts_df, architecture, training.seed
    )

    def encode_batch(rows: pa.RecordBatch) -> dict:
        words = Words.split(rows["text"])
        tokens = initial_model.tokens_of(words.lexicon)[words.codes]
        return {"tokens": from_bytes(tokens.view(np.uint8), 2 * words.bounds)}

    n_shards = training.steps * max(
        1, math.ceil(corpus_tokens / training.shard_tokens / training.steps)
    )
    encoded_df = map_texts(texts_df, encode_batch, "tokens binary").filter(
        length("tokens") > 0
    )
    shards_df = materialize(
        encoded_df.distinct().withColumn(
            "shard", pmod(xxhash64("tokens"), lit(n_shards))
        )
    )
    model = initial_model
    for step in range(training.steps):
        step_df = shards_df.filter(col("shard") % training.steps == step)
        model = _parameter_averaging_step(
            step_df, model, training.rate / (1 + step), training.seed, corpus_tokens
        )
    return model


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    The log-likelihood is in nats and covers the whole text; the perplexity is per token. A null
    or blank text has no tokens, a log-likelihood of 0 and a null perplexity. For a text that is
    mostly one long junk token, perplexity overflows to infinity but log-likelihood stays finite.
    """

    def score_batch(rows: pa.RecordBatch) -> dict:
        words = Words.split(rows["text"])
        log_likelihoods = segment_sums(model.log_probabilities(words), words.bounds)
        return {"n_tokens": words.sizes, "pseudo_log_likelihood": log_likelihoods}

    schema = "n_tokens bigint, pseudo_log_likelihood double"
    scored_df = map_texts(
        docs.select("doc_id", text_column()), score_batch, schema, ["doc_id"]
    )
    mean_log_likelihood = try_divide("pseudo_log_likelihood", "n_tokens")
    return scored_df.withColumn("pseudo_perplexity", exp(-mean_log_likelihood))
