"""Statistical tests, in Spark SQL, of whether a token is a random string in its encoding."""

import math
import string
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    broadcast,
    cbrt,
    coalesce,
    col,
    desc,
    exp,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    position,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
)

from galeworks.llm.expressions import bind_once, index_range

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Name, pattern and alphabet of each encoding; the first match is used. Before testing, single-case
# encodings are lowercased and URL-safe base64 is mapped to the standard alphabet.
ENCODINGS = (
    ("hex", "[0-9a-f]+|[0-9A-F]+", string.digits + "abcdef"),
    ("base32", "(?=.*[2-7])[A-Z2-7]+", "234567" + string.ascii_lowercase),
    (
        "base36",
        "(?=.*[0-9])([0-9a-z]+|[0-9A-Z]+)",
        string.digits + string.ascii_lowercase,
    ),
    ("base62", "[0-9A-Za-z]+", BASE62),
    ("base64", ".+", BASE62 + "+/"),
)
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/]")
# P-values are rounded up to a log scale with this many steps per halving, down to 2 ** -40.
STEPS_PER_HALVING = 8
MAX_STEP = 40 * STEPS_PER_HALVING
# Non-random tokens rarely have a p-value above this threshold.
RANDOM_P_THRESHOLD = 0.25


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def upper_tail(z: Column) -> Column:
    """Approximate the standard normal tail for ``z >= 0`` to 0.3% (Börjesson and Sundberg, 1979)."""
    return exp(-z * z / 2) / (
        math.sqrt(2 * math.pi) * (0.661 * z + 0.339 * sqrt(z * z + 5.51))
    )


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Convert chi-squared to a z-score with the Wilson-Hilferty transform, clamped at 0."""
    variance = 2 / (9 * dof)
    return greatest((cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance), lit(0.0))


def _symbol_uniformity_score(symbols: Column, alphabet: Column) -> Column:
    """Return the z-score of a chi-squared test for uniform symbol frequencies."""
    n = length(symbols)
    alphabet_size = length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(n - length(replace(symbols, symbol)), 2),
    )
    return _chi_squared_to_z_score(
        _array_sum(squared_counts) * alphabet_size / n - n, alphabet_size - 1
    )


def _class_shares(alphabet: Column) -> list[Column]:
    alphabet_size = length(alphabet)
    return [
        regexp_count(alphabet, lit(char_class)) / alphabet_size
        for char_class in CHARACTER_CLASSES
    ]


def _class_uniformity_score(symbols: Column, alphabet: Column) -> Column:
    """Return the z-score of a chi-squared test pooled by character class, for short tokens."""
    n = length(symbols)
    shares = _class_shares(alphabet)
    terms = [
        try_divide(
            F.pow(regexp_count(symbols, lit(char_class)) - n * share, 2), n * share
        )
        for char_class, share in zip(CHARACTER_CLASSES, shares, strict=True)
    ]
    non_null_terms = array_compact(array(*terms))
    return _chi_squared_to_z_score(_array_sum(non_null_terms), size(non_null_terms) - 1)


def _runs_score(symbols: Column, alphabet: Column) -> Column:
    """Return the z-score of a runs test on character classes."""
    n = length(symbols)
    shares = _class_shares(alphabet)
    sum_squares, sum_cubes = (
        reduce(add, (F.pow(share, exponent) for share in shares)) for exponent in (2, 3)
    )
    n_runs = regexp_count(
        symbols, lit("|".join(f"{char_class}+" for char_class in CHARACTER_CLASSES))
    )
    variance = (n - 1) * sum_squares * (1 - sum_squares) + 2 * (n - 2) * (
        sum_cubes - sum_squares * sum_squares
    )
    return (n_runs - 1 - (n - 1) * (1 - sum_squares)) / sqrt(variance)


def _serial_correlation_score(symbols: Column, alphabet: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbols' alphabet positions."""
    alphabet_size = length(alphabet)
    centered = transform(
        split(symbols, ""),
        lambda symbol: position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )

    def multiply_adjacent(values: Column) -> Column:
        indices = index_range(size(values) - 1)
        return transform(indices, lambda i: get(values, i) * get(values, i + 1))

    variance = (alphabet_size * alphabet_size - 1) / 12
    return (
        _array_sum(bind_once(centered, multiply_adjacent))
        / variance
        / sqrt(length(symbols) - 1)
    )


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest encoding that matches the token, or null for a null token."""
    return coalesce(
        *(when(token.rlike(f"^({pattern})$"), name) for name, pattern, _ in ENCODINGS)
    )


def randomness_p_values(token: Column, encoding: Column) -> Column:
    """Return the p-values for symbol uniformity, class uniformity, runs and serial correlation."""
    alphabet = coalesce(
        *(when(encoding == name, chars) for name, _, chars in ENCODINGS)
    )
    is_mixed_case = encoding.isin("base62", "base64")
    symbols = when(is_mixed_case, translate(token, "-_", "+/")).otherwise(lower(token))
    tests = (
        (_symbol_uniformity_score, 1),
        (_class_uniformity_score, 1),
        (_runs_score, 2),
        (_serial_correlation_score, 2),
    )

    def compute_p_values(args: Column) -> Column:
        return array(
            *(
                n_tails * bind_once(F.abs(test(args[0], args[1])), upper_tail)
                for test, n_tails in tests
            )
        )

    return when(
        token.isNotNull(), bind_once(array(symbols, alphabet), compute_p_values)
    )


def combine_p_values(p_values: Column) -> Column:
    """Combine dependent p-values into one using Simes's method."""
    scaled = transform(sort_array(p_values), lambda p, i: p / (i + 1))
    return bind_once(scaled, lambda values: array_min(values) * size(values))


def _rejection_thresholds(counts_df: DataFrame, level: float) -> DataFrame:
    """Return the first rejected p-value step for each test family, or null if none is rejected.

    Either of two rules can reject a step, along with all smaller p-values. Benjamini-Hochberg
    rejects tokens that are significantly non-random. Storey's method estimates the number of random
    tokens from the large p-values, and cuts off before the reported tokens would include too many
    non-random ones. The estimate is biased upward so that sampling noise alone does not cause
    rejections in small families.
    """
    family_window = Window.partitionBy("encoding", "band")
    p_value = F.pow(2, -col("step") / STEPS_PER_HALVING)
    empirical_cdf = F.sum("count").over(family_window.orderBy(desc("step"))) / F.sum(
        "count"
    ).over(family_window)
    is_non_random = p_value <= empirical_cdf * level / F.pow(2, "band")

    n_above_threshold = F.sum(
        when(p_value > RANDOM_P_THRESHOLD, col("count")).otherwise(0)
    ).over(family_window)
    estimated_n_random = (n_above_threshold + 3 * sqrt(n_above_threshold) + 5) / (
        1 - RANDOM_P_THRESHOLD
    )
    n_reported = F.sum("count").over(family_window.orderBy("step"))
    exceeds_fdr = (p_value <= RANDOM_P_THRESHOLD) & (
        1 - estimated_n_random * (1 - p_value) / n_reported > level
    )
    rejected_step = when(is_non_random | exceeds_fdr, col("step")).alias("step")
    families = counts_df.select("encoding", "band", rejected_step).groupBy(
        "encoding", "band"
    )
    return families.agg(F.min("step").alias("cut_off"))


def filter_random_tokens(
    tested_df: DataFrame, level: float, shortest: int, id_col: str | None = None
) -> DataFrame:
    """Keep the rows classified as random, based on ``encoding``, ``length`` and ``p_value``.

    Tokens are evaluated across the whole corpus, with one test family per encoding and log2 length
    band. The false discovery rate among returned tokens is about ``level``. Of the tokens rejected
    as significantly non-random, at most that fraction are actually random. This bound halves with
    each doubling of length, since longer tokens are easier to classify. Only counts per p-value
    step are aggregated, for at most 5 * 32 families.

    Rows with the same ``id_col`` value are duplicates of one token. Duplicates add no evidence, so
    they are counted once and get the same result. Without ``id_col``, each row is a distinct token.
    """
    scaled_log_p = -STEPS_PER_HALVING * log2(greatest("p_value", lit(1e-300)))
    binned_df = tested_df.withColumns(
        {
            "band": floor(log2(col("length") / shortest) + 1e-12),
            "step": least(floor(scaled_log_p), lit(MAX_STEP)),
        }
    )
    group_cols = ["encoding", "band", "step"]
    tokens_df = (
        binned_df.select(*group_cols, id_col).distinct() if id_col else binned_df
    )
    thresholds_df = _rejection_thresholds(tokens_df.groupBy(*group_cols).count(), level)
    joined_df = binned_df.join(broadcast(thresholds_df), ["encoding", "band"])
    is_random = col("cut_off").isNull() | (col("step") < col("cut_off"))
    return joined_df.filter(is_random).select(*tested_df.columns)
