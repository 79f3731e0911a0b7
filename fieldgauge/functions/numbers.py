"""Expressions for parsing raw text as numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, when

# Patterns for the accepted numeric formats. Padding is any character up to U+0020.
_PADDING = r"[\x00-\x20]*+"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[dDfF]?"
_SPECIAL = r"(?i:nan|[+-]?inf(?:inity)?)"


def as_double(value: Column) -> Column:
    """Cast a value to double, ignoring padding. Malformed text returns null instead of raising."""
    return value.try_cast("double")


def is_finite(number: Column | str) -> Column:
    """Return whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def value_class(text: Column) -> Column:
    """Classify raw text as 'null', 'blank', 'integer', 'decimal' or 'text'.

    Uses regexes rather than a cast, because every failed cast throws an exception inside
    Spark, which makes non-numeric columns many times slower to classify.
    """
    return (
        when(text.isNull(), "null")
        .when(text.rlike(rf"\A{_PADDING}{_INTEGER}{_PADDING}\z"), "integer")
        .when(
            text.rlike(rf"\A{_PADDING}(?:{_DECIMAL}|{_SPECIAL}){_PADDING}\z"), "decimal"
        )
        .when(text.rlike(rf"\A{_PADDING}\z"), "blank")
        .otherwise("text")
    )


def bucket_lower_bound(number: Column, width: int, top: int) -> Column:
    """Return the lower bound of the bucket that contains a number.

    The bucket at ``top`` is open-ended. Null, NaN and negative numbers map to bucket -1.
    """
    return (
        when(number.isNull() | isnan(number) | (number < 0), -1)
        .when(number >= top, top)
        .otherwise(number - number % width)
        .cast("int")
    )
