"""Tests for document quality metrics and per-host boilerplate removal."""

import random
import re
from collections import Counter

from galeworks.llm.line_frequency import (
    QualityThresholds,
    clean_documents,
    assess_document_quality,
)
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_reference_implementation(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "é# ",
        "<😀>\t",
        "\n",
        "a\n",
        "\r\n",
        "c d ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(150)]
    rows = [
        *enumerate(texts + ["a a", "a a", "a a a", "a a a a"]),
        *make_edge_case_rows(),
    ]
    actual = assess_document_quality(documents(spark, rows, clashing=True)).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        reference_counts(*r[:2]) for r in rows
    )
    assert all(row.kept == (not row.base_failed and not row.depleted) for row in actual)


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    banner = generate_text(60, "banner")
    bodies = [generate_text(70, seed) for seed in range(12)]
    rows = [
        (0, f"{bodies[0]}\nVisit us, in 2024!", "en", None),
        (1, f"VISIT  us in 1999\n{bodies[1]}\nvisit us in 2001", "en", None),
        (2, f"{bodies[2]}\nvisit us in 2025.\n{banner}", "en", None),
        (3, f"{banner}\n{generate_text(59, 3)}", "en", None),
        (4, f"{banner}\n{generate_text(60, 4)}", "en", None),
        *[(5, f"{bodies[5]}\nVisit us in 2024", "en", "b")] * 3,
        (6, f"{bodies[6]}\nVisit us in 2024", "en", "b"),
    ]
    docs = documents(spark, rows, clashing=True)
    quality_df = assess_document_quality(docs).select(
        "doc_id", "removed_lines", "n_removed_words", "kept"
    )
    assert to_sorted_tuples(quality_df.collect()) == [
        (0, [1], 4, True),
        (1, [0, 2], 8, True),
        (2, [1, 2], 64, True),
        (3, [0], 60, False),
        (4, [0], 60, True),
        *[(5, [], 0, True)] * 3,
        (6, [], 0, True),
    ]
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    assert to_sorted_tuples(
        cleaned_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(
        [
            *enumerate(bodies[:3]),
            (4, generate_text(60, 4)),
            *(row[:2] for row in rows[5:]),
        ]
    )


def test_large_host_removes_only_lines_exceeding_max_documents(spark):
    footers = ["often"] * 6 + ["at the limit"] * 5 + [""] * 89
    docs = documents(
        spark, [f"{generate_text(50, n)}\n{footer}" for n, footer in enumerate(footers)]
    )
    affected_df = assess_document_quality(
        docs, limits=QualityThresholds(max_documents=5)
    ).filter("n_removed_words > 0")
    assert sorted(row.doc_id for row in affected_df.collect()) == list(range(6))
