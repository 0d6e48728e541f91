"""Tests for subword sampling: lattice distribution, per-key determinism and lossless decoding."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from galeworks.llm import piece_lattice
from galeworks.llm.piece_lattice import Vocabulary, sample, decode_pieces
from galeworks.llm.piece_sampling import DEFAULT_MODEL, decode, encode, load_vocabulary
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

PIECES = {
    " ": -2.0,
    "a": -1.5,
    "b": -2.5,
    "ab": -2.2,
    " a": -3.0,
    "aba": -4.0,
    "ba": -3.1,
}


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def enumerate_segmentations(text):
    if not text:
        yield ()
    for piece in filter(text.startswith, PIECES):
        yield from (
            (piece, *rest) for rest in enumerate_segmentations(text[len(piece) :])
        )


def test_samples_follow_exact_segmentation_distribution():
    small_vocab = Vocabulary.of(
        dict(enumerate(PIECES.items(), 256)), range(256), 256 + len(PIECES)
    )
    n_samples = 40_000
    id_to_piece = dict(enumerate(PIECES, 256))
    keys = np.random.default_rng(1).integers(1 << 63, size=n_samples, dtype=np.uint64)
    samples = sample(
        small_vocab, pa.array(["abab aba"] * n_samples), keys, alpha=0.7
    ).to_pylist()
    observed = Counter(tuple(map(id_to_piece.get, ids)) for ids in samples)
    weights = {
        s: math.exp(0.7 * sum(map(PIECES.get, s)))
        for s in enumerate_segmentations(" abab aba")
    }
    assert set(observed) == set(weights)
    for segmentation, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[segmentation] - expected) < 4.5 * math.sqrt(expected)


@pytest.mark.parametrize("long_word", [1, 5, 100])
def test_long_word_threshold_does_not_change_sampled_pieces(
    vocabulary, monkeypatch, long_word
):
    letters = "".join(random.Random(1).choices("acgt", k=900))
    texts = pa.array(
        [
            "a" * 700,
            "-" * 501,
            None,
            letters,
            "на" * 200,
            "",
            f"梦😀 {generate_text(9, 1)}",
        ]
    )
    keys = np.arange(len(texts), dtype=np.uint64)
    expected = sample(vocabulary, texts, keys, 0.5)
    monkeypatch.setattr(piece_lattice, "LONG_WORD", long_word)
    assert sample(vocabulary, texts, keys, 0.5) == expected


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" \n▁ab梦😀<s>"), min_size=1))
def test_arbitrary_text_round_trips(vocabulary, texts):
    ids = sample(
        vocabulary, pa.array(texts, pa.string()), np.ones(len(texts), np.uint64), 0.2
    )
    assert decode_pieces(vocabulary, ids).cast(pa.string()).to_pylist() == texts


def test_edge_cases_decode_losslessly_in_spark_and_sentencepiece(spark, vocabulary):
    rows = [
        *make_edge_case_rows(),
        (1, "  two▁marks  <s> ﬁ\t"),
        (2, "a" * 20_000),
        (3, "梦想" * 150_000),
    ]
    encoded_df = encode(documents(spark, rows, clashing=True), vocabulary)
    expected = to_sorted_tuples(row[:2] for row in rows)
    encoded_rows = encoded_df.collect()
    assert to_sorted_tuples(decode(encoded_df, vocabulary).collect()) == expected
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or [])
        for row in encoded_rows
    )
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    decoded = [
        (doc_id, None if ids is None else processor.decode(ids))
        for doc_id, ids, *_ in encoded_rows
    ]
    assert to_sorted_tuples(decoded) == expected


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    docs = documents(spark, [generate_text(50, i % 2) for i in range(8)])

    def sample_piece_ids(df, seed):
        return {
            doc_id: tuple(ids)
            for doc_id, ids, *_ in encode(df, vocabulary, seed=seed).collect()
        }

    baseline = sample_piece_ids(docs, 0)
    assert sample_piece_ids(docs.repartition(5), 0) == baseline
    assert len({*baseline.values(), *sample_piece_ids(docs, 1).values()}) == 16
