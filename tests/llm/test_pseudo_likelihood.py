"""Tests that the masked language model is normalized, is bidirectional and scores every token."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from galeworks.llm.batches import Words
from galeworks.llm.pseudo_likelihood import (
    FIRST_WORD_ID,
    TrainingConfig,
    fit_masked_model,
    score_documents,
)
from galeworks.llm.window_network import Architecture, train_epoch, log_probabilities
from tests.llm.corpora import documents, to_sorted_tuples, make_edge_case_rows

TINY_ARCHITECTURE = Architecture(
    radius=2, embedding=3, hidden=4, classes=3, class_size=4
)
SHARDED_TRAINING = TrainingConfig(shard_tokens=40_000)


def counting(seed, size=300):
    """Generate synthetic text in which each word is usually determined by the previous one."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(size):
        word_ids.append(
            rng.randrange(20) if rng.random() < 0.1 else (word_ids[-1] + 1) % 20
        )
    return " ".join(f"w{word_id}" for word_id in word_ids[1:])


def corpus(spark):
    return documents(
        spark,
        [*enumerate(map(counting, range(500))), *make_edge_case_rows()],
        clashing=True,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(corpus(spark), training=SHARDED_TRAINING)


def random_weights():
    return np.random.default_rng(1).normal(
        size=len(TINY_ARCHITECTURE.initial_weights(np.ones(12), 1))
    )


def reference_pseudo_likelihood(model, text):
    """Compute the pseudo-log-likelihood one word at a time using plain matrix products."""
    weights = model.shape.views(model.weights.astype(float))
    vocab = model.words.to_pylist()
    words, total = text.encode().split(), 0.0
    tokens = [
        vocab.index(word) + FIRST_WORD_ID if word in vocab else word[0] + 1
        for word in words
    ]
    padded = [0, 0, *tokens, 0, 0]
    for i, (word, token) in enumerate(zip(words, tokens)):
        context = weights["embed"][padded[i : i + 2] + padded[i + 3 : i + 5]].ravel()
        hidden = np.append(np.tanh(context @ weights["mix"] + weights["mix_bias"]), 1)
        class_id, index_in_class = divmod(token, model.shape.class_size)
        for layer, target in (
            (weights["group"], class_id),
            (weights["member"][class_id], index_in_class),
        ):
            total += (hidden @ layer)[target] - np.log(np.exp(hidden @ layer).sum())
        if word not in vocab:
            total += sum(
                model.spelling[256 * a + b] for a, b in zip(word, word[1:] + b" ")
            )
    return total


def test_token_probabilities_at_a_position_sum_to_one():
    sequences = np.array(
        [[3, 7, token, 5] for token in range(TINY_ARCHITECTURE.tokens)]
    )
    log_probs = log_probabilities(
        TINY_ARCHITECTURE, random_weights(), sequences.ravel(), np.arange(13) * 4
    )
    assert np.exp(log_probs[2::4]).sum() == pytest.approx(1)


def test_training_step_matches_numerical_gradient():
    weights = random_weights()
    tokens = np.array([3, 7, 1, 11, 7, 2])
    offsets = np.array([0, 4, 6])
    perturbed_scores = [
        [
            log_probabilities(
                TINY_ARCHITECTURE, weights + sign * delta, tokens, offsets
            ).sum()
            for sign in (1, -1)
        ]
        for delta in 1e-6 * np.eye(len(weights))
    ]
    gradient = -np.diff(perturbed_scores)[:, 0] / 2e-6
    step = (
        train_epoch(
            TINY_ARCHITECTURE, weights, tokens, offsets, 1.0, np.random.default_rng(1)
        )
        - weights
    )
    assert step == pytest.approx(gradient / np.sqrt(100 + gradient**2), abs=1e-6)


def test_vocabulary_contains_most_frequent_corpus_words(spark, model):
    texts = (row.text or "" for row in corpus(spark).collect())
    counts = Counter(word for text in texts for word in text.encode().split())
    ranked = sorted(counts, key=lambda word: (-counts[word], word))
    assert model.words.to_pylist() == ranked[: model.shape.tokens - FIRST_WORD_ID]


def test_scores_match_reference_implementation(spark, model):
    texts = [counting("unseen", 40), "w1", "w3 Ünseen! w5\nw6"]
    scores = sorted(score_documents(documents(spark, texts), model).collect())
    expected = [reference_pseudo_likelihood(model, text) for text in texts]
    assert [row.pseudo_log_likelihood for row in scores] == pytest.approx(
        expected, rel=1e-4
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text_and_gibberish(
    spark, model
):
    words = counting("unseen").split()
    texts = [
        words,
        random.Random(1).sample(words, len(words)),
        [f"{w}$$$" for w in words],
    ]
    scores = sorted(
        score_documents(documents(spark, list(map(" ".join, texts))), model).collect()
    )
    fluent, shuffled, gibberish = (row.pseudo_perplexity for row in scores)
    assert fluent < 3 and shuffled > 5 * fluent and gibberish > shuffled


def test_left_or_right_context_alone_predicts_masked_word(model):
    texts = pa.array(["w3 w4 w5", "w3 w4 w15", "w5 w6 w7", "w15 w6 w7"])
    log_probs = model.log_probabilities(Words.split(texts)).reshape(4, 3)
    assert (
        log_probs[0, 2] > log_probs[1, 2] + 1 and log_probs[2, 0] > log_probs[3, 0] + 1
    )


def test_training_does_not_depend_on_partitioning(spark, model):
    retrained = fit_masked_model(
        corpus(spark).repartition(5), training=SHARDED_TRAINING
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_edge_cases_are_fully_scored_and_blank_rows_have_null_perplexity(spark, model):
    rows = make_edge_case_rows()
    scores = score_documents(documents(spark, rows, clashing=True), model).collect()
    token_counts = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert to_sorted_tuples(row[:2] for row in scores) == to_sorted_tuples(token_counts)
    for _, n_tokens, log_likelihood, perplexity in scores:
        assert (
            log_likelihood < 0 < perplexity
            if n_tokens
            else (log_likelihood, perplexity) == (0, None)
        )


def test_long_random_token_has_infinite_perplexity_but_finite_log_likelihood(
    spark, model
):
    random_token = random.Random(1).randbytes(5000).hex()
    (row,) = score_documents(documents(spark, [random_token]), model).collect()
    assert np.isfinite(row.pseudo_log_likelihood) and row.pseudo_perplexity == np.inf
