"""Small test corpora. All texts are synthetic."""

import random

from galeworks.runtime import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, to test for name collisions.
CONFLICTING_COLUMNS = [
    "doc",
    "found",
    "n_words",
    "rank",
    "rejected",
    "score",
    "verdict",
    "_salt",
    "DOC_",
]
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung keit ver ge ü ß tz pf lich ach".split(),
    "fr": "eau é è ç oi que elle ment aux ier ê tre".split(),
}


def generate_text(num_words, seed, lang="en"):
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows, clashing=False):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, or texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    extra_columns = CONFLICTING_COLUMNS if clashing else []
    records = [
        {
            "lang": "en",
            "source": "a",
            "n_chars": None if row[1] is None else len(row[1]),
        }
        | dict(zip(["doc_id", "text", "lang", "source"], row))
        | dict.fromkeys(extra_columns, "mine")
        for row in rows
    ]
    schema = ", ".join([DOCUMENT_SCHEMA, *(f"{name} string" for name in extra_columns)])
    return create_small_df(spark, records, schema).coalesce(2)


def items(spark, rows):
    records = [{"item_id": item_id, "text": text} for item_id, text in rows]
    return create_small_df(spark, records, "item_id bigint, text string").coalesce(1)


def make_edge_case_rows(first_id=9000):
    """Build rows with nulls in every column, blank and very long texts, a duplicate row and a duplicate id."""
    long_text = "\n".join(generate_text(100, f"long {line}") for line in range(600))
    texts = [
        None,
        "",
        " \n\t\r\n",
        "?! 123",
        "x",
        "İK😀 ΟΔΟΣ é\x00\x1f a\x0bb",
        long_text,
    ]
    duplicate_row = (first_id + 20, generate_text(60, "repeated"))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 20, generate_text(70, "same id")),
        (None, generate_text(55, "no id")),
        (first_id + 21, generate_text(65, "no labels"), None, None),
        (None, None, None, None),
    ]


def to_sorted_tuples(rows):
    """Convert rows to sorted tuples for order-independent comparison."""
    return sorted((tuple(row) for row in rows), key=repr)
