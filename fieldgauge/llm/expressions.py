"""Column expressions on words and lines."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """The words of a text joined by one space; empty for a null text."""
    other_gaps = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    text = coalesce(text, lit(""))
    # Most lines have no such gap, and plain searches tell that far sooner than the pattern.
    has_other_gap = reduce(or_, map(text.contains, ("  ", *"\t\n\x0b\x0c\r")))
    return trim(
        when(has_other_gap, regexp_replace(text, other_gaps, " ")).otherwise(text)
    )


def lines(text: Column) -> Column:
    """The pieces of a text between line feeds; null for a null text."""
    return split(text, "\n")


def remove_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines that have these numbers, from 0; unchanged if they are null."""

    def joined(all_lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(all_lines) - 1), numbers)
        return array_join(transform(kept, lambda number: all_lines[number]), "\n")

    return when(numbers.isNull(), text).otherwise(let(lines(text), joined))


def index_range(count: Column) -> Column:
    """The integers from 0 below ``count``; none if it is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once for each row.

    A column that a lambda mentions may be inlined there, and is then computed for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
