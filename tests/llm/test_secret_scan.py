"""Reference regexes for secret scanning, and tests for separating random tokens from identifiers."""

import math
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from galeworks.llm.randomness import randomness_p_values, filter_random_tokens
from galeworks.runtime import create_small_df
from tests.llm.corpora import to_sorted_tuples

# All credentials in this module are fake test data.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 16),
    "hex": ("[0-9a-f]+", 32),
}


def find_spans_by_regex(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex or 0]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_randomness_p_values_match_manual_calculation(spark):
    """Each hex digit twice, ascending, gives uniform counts, two runs and high serial correlation."""
    centered = [digit - 7.5 for digit in range(16) for _ in range(2)]
    serial_z = (
        sum(a * b for a, b in zip(centered, centered[1:])) / (255 / 12) / math.sqrt(31)
    )
    p_same_pair = (10 / 16) ** 2 + (6 / 16) ** 2
    p_same_triple = (10 / 16) ** 3 + (6 / 16) ** 3
    runs_z = (1 - 31 * (1 - p_same_pair)) / math.sqrt(
        31 * p_same_pair * (1 - p_same_pair) + 60 * (p_same_triple - p_same_pair**2)
    )
    token = lit("".join(digit * 2 for digit in "0123456789abcdef"))
    expected = [
        0.5,
        0.5,
        *(math.erfc(abs(z) / math.sqrt(2)) for z in (runs_z, serial_z)),
    ]
    actual = spark.range(1).select(randomness_p_values(token, lit("hex"))).first()[0]
    assert actual == pytest.approx(expected, rel=0.004)


def test_step_up_procedure_runs_per_family_with_lower_alpha_for_longer_tokens(spark):
    p_values = [2.0**-4, 2.0**-4, 2.0**-3, 0.9]
    rows = [
        {"encoding": "hex", "length": length, "p_value": p}
        for length in (39, 40)
        for p in p_values
    ]
    candidates_df = create_small_df(
        spark, rows, "encoding string, length int, p_value double"
    )
    filtered_df = filter_random_tokens(candidates_df, level=0.2, shortest=20).drop(
        "encoding"
    )
    assert to_sorted_tuples(filtered_df.collect()) == [
        (39, 0.9),
        *((40, p) for p in p_values),
    ]


def test_many_near_random_identifiers_yield_few_false_positives(spark):
    """Each identifier could pass alone, but as a group they far outnumber the large p-values."""
    keys_df = spark.range(1000).selectExpr(
        "(id + 0.5) / 1000D AS p_value", "true AS is_key"
    )
    identifiers_df = spark.range(20_000).selectExpr(
        "0.03D + id / 2e6 AS p_value", "false AS is_key"
    )
    candidates_df = keys_df.union(identifiers_df).selectExpr(
        "*", "'base62' AS encoding", "24 AS length"
    )
    counts = dict(
        filter_random_tokens(candidates_df, level=0.02, shortest=20)
        .groupBy("is_key")
        .count()
        .collect()
    )
    assert counts[True] > 950 and counts.get(False, 0) <= 20
