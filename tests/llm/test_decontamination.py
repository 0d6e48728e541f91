"""Tests that winnowing finds every benchmark n-gram that an exhaustive sliding window finds."""

import random
import re

import pytest
from pyspark.sql.functions import col

from galeworks.llm import decontamination
from galeworks.llm.decontamination import drop_contaminated, find_contamination
from galeworks.llm.expressions import lowercase_words
from galeworks.llm.hot_keys import join_salted
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    items,
    make_edge_case_rows,
    generate_text,
)


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, benchmark):
    ids_by_ngram = {}
    for item_id, text in benchmark:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            id_string = "" if item_id is None else str(item_id)
            ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                id_string
            )
    ngram_sizes = set(map(len, ids_by_ngram))
    for doc_id, text, *_ in rows:
        words = words_of(text)
        positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    positions = positions | set(range(start, start + size))
                    matched_ids = matched_ids | item_ids
        yield doc_id, len(words), sorted(positions), sorted(matched_ids)


def collect_expanded_spans(df):
    return to_sorted_tuples(
        (
            doc_id,
            n_words,
            [position for start, end in spans for position in range(start, end)],
            item_ids,
        )
        for doc_id, n_words, spans, item_ids in df.collect()
    )


@pytest.mark.parametrize(
    "short_items", [[], ["É", "b c", "c a c b", "a a b a a b c", None, "!"]]
)
def test_hits_match_brute_force_on_repetitive_texts(spark, short_items):
    rng = random.Random(1)

    def generate_repetitive_text(size):
        words = ["a ", "A, ", "b\n", "c-", "É ", "é "]
        return "".join(rng.choices(words, [9, 9, 12, 1, 1, 1], k=size))

    long_text = make_edge_case_rows()[6][1]
    texts = [
        generate_repetitive_text(size) for size in (10, 11, 25, 40, 40, 40)
    ] + short_items
    benchmark = [
        *enumerate(texts, 7),
        (7, texts[0]),
        (None, long_text[-200:]),
        (1, "a " * 30),
    ]
    rows = [
        *enumerate(generate_repetitive_text(rng.randrange(120)) for _ in range(150)),
        *make_edge_case_rows(),
    ]
    result = find_contamination(
        documents(spark, rows, clashing=True), items(spark, benchmark)
    )
    expected = to_sorted_tuples(brute_force_contamination(rows, benchmark))
    assert collect_expanded_spans(result) == expected
    assert 30 < sum(bool(row[2]) for row in expected) < len(rows)


def test_drops_ten_word_overlap_at_every_offset_and_keeps_nine_word_overlap(spark):
    item_words = generate_text(40, "item").split()
    texts = [
        f"Before {' '.join(item_words[start : start + size]).title()}, after."
        for size in (9, 10)
        for start in range(31)
    ]
    docs = documents(spark, [*texts, None, ""], clashing=True)
    clean_docs = drop_contaminated(docs, items(spark, [(1, " ".join(item_words))]))
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [*range(31), 62, 63]


def test_empty_benchmark_matches_nothing(spark):
    result = find_contamination(
        documents(spark, [generate_text(30, 1)]), items(spark, [])
    )
    assert collect_expanded_spans(result) == [(0, 30, [], [])]


def test_phrase_shared_by_all_items_and_documents_does_not_cause_join_explosion(
    spark, monkeypatch
):
    joins = []

    def spy_join_salted(*args):
        joins.append(join_salted(*args))
        return joins[-1]

    monkeypatch.setattr(decontamination, "join_salted", spy_join_salted)
    boilerplate, size = generate_text(9, "stock"), 300
    benchmark = [(n, f"q{n} {boilerplate} a{n}") for n in range(size)]
    rows = [(n, f"x{n} {boilerplate} y{n}") for n in range(size)] + [
        (size, f"x {boilerplate} a7")
    ]
    result = find_contamination(documents(spark, rows), items(spark, benchmark))
    assert collect_expanded_spans(result) == to_sorted_tuples(
        brute_force_contamination(rows, benchmark)
    )
    assert size <= max(joined.count() for joined in joins) < 20 * size


def test_tokenizer_splits_only_on_ascii_separators_and_lowercases_only_ascii(spark):
    characters = [
        *map(chr, range(0x250)),
        "\N{KELVIN SIGN}",
        "\N{LINE SEPARATOR}",
        "😀",
    ]
    texts = [f"{char}A{char}{char}b{char}" for char in characters] + [None, "", "  "]
    result = documents(spark, texts).select("doc_id", lowercase_words(col("text")))
    assert dict(result.collect()) == dict(enumerate(map(words_of, texts)))
