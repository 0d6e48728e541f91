"""Column expressions over the words and lines of a text, all linear in its length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# Every ASCII character but letters and digits. All characters beyond ASCII belong to words.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    A plain alias can be inlined into a lambda, where it is evaluated again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """The array 0, 1, ... of ``count`` numbers; empty if ``count`` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def lowercase_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case. A null text has none.

    One pass folds the case and turns separators into spaces, which is far cheaper than a pattern.
    """
    spaced = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return array_remove(split(spaced, " "), "")


def spans_to_positions(spans: Column) -> Column:
    """The sorted positions inside any of the ``(start, end)`` spans, ends excluded."""
    positions = transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    return sort_array(array_distinct(flatten(positions)))


def positions_to_spans(positions: Column) -> Column:
    """Sorted distinct positions as the fewest ``(start, end)`` spans, ends excluded."""
    following = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, following),
        array_except(following, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def remove_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these numbers, counted from 0; unchanged if there are none."""

    def remaining(lines: Column) -> Column:
        kept = array_except(index_range(size(lines)), numbers)
        return array_join(transform(kept, lambda number: get(lines, number)), "\n")

    return when(
        array_size(numbers) > 0, bind_once(split(text, "\n"), remaining)
    ).otherwise(text)
