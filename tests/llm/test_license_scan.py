"""Tests that license templates match only their required wording and the variations their markup allows."""

import re
from itertools import product

import numpy as np
import pytest

from galeworks.llm.license_scan import find_licenses
from galeworks.llm.license_templates import LICENSE_TEXTS
from galeworks.llm.token_automaton import ANY_WORD, Automaton
from tests.llm.corpora import documents, make_edge_case_rows


def render_license(label):
    """Render a license template with a fictitious copyright holder and numbered conditions."""
    markup = dict(LICENSE_TEXTS)[label].replace("<bullet:0-1>", "1.")
    return re.sub(
        r"[\[\]]", "", re.sub("<holder.*?>", "(c) 2020 Example Works Ltd", markup)
    )


@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        ("a [b [c]] a", "a(bc?)?a"),
        ("(a b|c) <x:0-2> (b|a a)", "(ab|c).{0,2}(b|aa)"),
        ("[a <x:1-2>] c [a|b]", "(a.{1,2})?c[ab]?"),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    automaton = Automaton([markup])
    for text in (
        "".join(chars) for size in range(7) for chars in product("abcz", repeat=size)
    ):
        matches = automaton.matches(
            np.array([automaton.words.get(w, ANY_WORD) for w in text], int)
        )
        assert bool(matches) == bool(re.search(pattern, text))
        assert all(
            re.fullmatch(pattern, text[match.start : match.end]) for match in matches
        )


@pytest.mark.parametrize("markup", ["[a]", "<x:1-2> a", "a (b", "a ] b", "a (b]"])
def test_rejects_malformed_templates(markup):
    with pytest.raises(ValueError):
        Automaton([markup])


def test_detects_licenses_and_notices_but_not_altered_wording(spark):
    cases = {
        render_license("mit"): {"mit"},
        render_license("mit").replace("sublicense, ", ""): set(),
        render_license("mit").replace("is hereby", "is not hereby"): set(),
        render_license("isc").upper(): {"isc"},
        render_license("bsd-2-clause"): {"bsd-2-clause"},
        render_license("bsd-3-clause").replace("\n", "\n * "): {"bsd-3-clause"},
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "This is licensed under the GNU General Public License, version 3.": {
            "gpl-3.0"
        },
        "Released under the GNU Lesser General Public License v2.1": {"lgpl-2.1"},
        "Text: CC BY-NC 4.0. Photos: all rights reserved.": {
            "cc-by-nc-4.0",
            "all-rights-reserved",
        },
        "// SPDX-License-Identifier: MPL-2.0": {"mpl-2.0"},
        "We like the MIT license.": set(),
    }
    result = sorted(find_licenses(documents(spark, list(cases))).collect())
    labels = [
        {match.label for match in row.matches if not match.is_mention} for row in result
    ]
    assert labels == list(cases.values())


def test_reports_offsets_of_every_mention_including_at_end_of_long_text(spark):
    rows = [
        (1, "cc cc-by, CC_BY éMIT license"),
        (2, "word " * 100_000 + "MIT\nLicense"),
        (3, "cc"),
    ]
    rows += [(4, "by"), *make_edge_case_rows()]
    result = find_licenses(documents(spark, rows, clashing=True)).collect()
    assert len(result) == len(rows)
    assert {
        row.doc_id: (row.n_words, row.matches) for row in result if row.matches
    } == {
        1: (7, [("cc-by", 1, 3, 2, True), ("cc-by", 3, 5, 2, True)]),
        2: (100_002, [("mit", 100_000, 100_002, 2, True)]),
    }
