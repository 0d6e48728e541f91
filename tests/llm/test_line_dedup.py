"""Tests that winnowing removes exactly the same lines as a brute-force search over all runs."""

import random

import pytest

from galeworks.llm.line_dedup import (
    RunThreshold,
    dedupe_lines,
    drop_repeated_lines,
    winnow_lines,
)
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)


def brute_force_line_dedup(rows, threshold):
    first_seen, results = {}, {}
    for key in sorted(
        {row[:2] for row in rows}, key=lambda key: (key[0] is None, key[0] or 0)
    ):
        lines, removed = (key[1] or "").split("\n"), set()
        trimmed = (line.encode().strip() for line in lines)
        non_blank = [(line_no, line) for line_no, line in enumerate(trimmed) if line]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(len(non_blank), start + 12) + 1):
                line_nos, run = zip(*non_blank[start:end])
                if (
                    len(run) >= threshold.lines
                    or len(b" ".join(run).split()) >= threshold.words
                ):
                    first_key, last_line_no = first_seen.setdefault(
                        run, (key, line_nos[-1])
                    )
                    if first_key != key or last_line_no < line_nos[0]:
                        removed |= set(range(line_nos[0], line_nos[-1] + 1))
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[key] = (key[0], deduped_text if removed else key[1], len(removed))
    return [results[row[:2]] for row in rows]


@pytest.mark.parametrize(
    "rule", [RunThreshold(), RunThreshold(lines=3), RunThreshold(lines=5, words=35)]
)
def test_dedupe_lines_matches_brute_force(spark, rule):
    rng = random.Random(1)
    line_pool = [
        generate_text(n_words, n_words) for n_words in (2, 3, 4, 20, 30, 55)
    ] + ["", "  "]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(120)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = dedupe_lines(documents(spark, rows, clashing=True), rule).drop(
        "removed_runs"
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force_line_dedup(rows, rule)
    )


def test_removes_entire_duplicate_run_and_keeps_first_occurrence(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "x\n a\nb\r\n\nc\nd\ne\ny",
        "a\nb\nz",
        "r\nr\nr\nr\nr\nr\nr",
    ]
    assert to_sorted_tuples(
        dedupe_lines(documents(spark, texts), RunThreshold(lines=3)).collect()
    ) == [
        (0, texts[0], 0, []),
        (1, "x\ny", 6, [(1, 7)]),
        (2, texts[2], 0, []),
        (3, "r\nr\nr", 4, [(3, 7)]),
    ]


def test_default_threshold_removes_duplicates_of_any_length(spark):
    texts = ["Menu\na\nb", "x\n Menu\ny", "a\nb\nz", "r\n\nr\nr", "Menu"]
    docs = documents(spark, texts)
    assert to_sorted_tuples(dedupe_lines(docs).collect()) == [
        (0, texts[0], 0, []),
        (1, "x\ny", 1, [(1, 2)]),
        (2, "z", 2, [(0, 2)]),
        (3, "r\n", 2, [(2, 4)]),
        (4, "", 1, [(0, 1)]),
    ]
    deduped_df = drop_repeated_lines(docs).select("doc_id", "text")
    assert to_sorted_tuples(deduped_df.collect()) == [
        (0, texts[0]),
        (1, "x\ny"),
        (2, "z"),
        (3, "r\n"),
    ]


def test_drop_repeated_lines_drops_emptied_documents_and_updates_n_chars(spark):
    passage = generate_text(51, 1)
    docs = documents(
        spark, [passage, passage, f"own\n{passage}", None, " "], clashing=True
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "n_chars", "found").collect()
    ) == [
        (0, passage, len(passage), "mine"),
        (2, "own", 3, "mine"),
        (3, None, None, "mine"),
        (4, " ", 1, "mine"),
    ]


def test_fingerprints_cover_every_window_at_expected_density():
    text = "\n".join(f"line {i}" for i in range(2000)).encode()
    selected = [
        line_nos[index]
        for _, index, line_nos, *_ in winnow_lines(text, RunThreshold(lines=7))
    ]
    assert max(b - a for a, b in zip([-1, *selected], [*selected, 2000])) <= 7
    assert len(selected) == pytest.approx(2000 * 2 / 8, rel=0.1)
