"""Helpers for cleaning strings and parsing text and JSON documents stored in a column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    btrim,
    concat,
    from_json,
    lit,
    replace,
    split,
    try_parse_json,
    upper,
    when,
)

from galeworks.functions import ColumnLike, as_column

# The characters with the Unicode White_Space property, in code point order.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def trim_whitespace(text: ColumnLike) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips spaces."""
    return btrim(as_column(text), lit(WHITESPACE_CHARS))


def normalized_key(text: ColumnLike) -> Column:
    """Trim and uppercase a string, preserving accents."""
    return upper(trim_whitespace(text))


def matches(text: ColumnLike, pattern: str) -> Column:
    """Return whether the entire string matches; unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def non_empty_lines(content: ColumnLike) -> Column:
    """Split a UTF-8 document into lines, dropping empty ones."""
    return array_remove(split(as_column(content).cast("string"), r"\r?\n"), "")


def parse_json_object(document: ColumnLike, schema: str) -> Column:
    """Parse JSON into a ``schema`` struct; null unless the input is exactly one JSON object.

    ``from_json`` alone returns partial results for truncated input and ignores trailing text.
    Parsing the document as the first element of a two-element array detects both cases.
    """
    text = as_column(document).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(",0]")))
    is_well_formed = array_size(wrapped.try_cast("array<variant>")) == 2
    return when(
        text.rlike(r"\A\s*\{") & is_well_formed,
        from_json(text, schema, STRICT_JSON_OPTIONS),
    )


def escape_html(text: ColumnLike) -> Column:
    """Escape text for use inside an HTML element or a double-quoted attribute."""
    escaped = as_column(text)
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
