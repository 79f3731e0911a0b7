"""String expressions for concatenation, pattern profiling and normalization."""

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    greatest,
    length,
    lit,
    octet_length,
    pandas_udf,
    regexp_replace,
    translate,
    trim,
    when,
)

# Separator and null placeholder used when a text profile concatenates values.
SEPARATOR = ", "
NULL_LITERAL = "null"


def join_values(values: Column) -> Column:
    """Join a string array, using a placeholder for nulls so that n values get n - 1 separators."""
    return array_join(values, SEPARATOR, NULL_LITERAL)


def joined_length(char_count: Column, null_count: Column, row_count: Column) -> Column:
    """Compute a column's concatenated length from its character, null and row counts."""
    separator_count = greatest(row_count - 1, lit(0))
    return (
        char_count + null_count * len(NULL_LITERAL) + separator_count * len(SEPARATOR)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def value_shape(text: Column) -> Column:
    """Reduce text to a character-class pattern, so that '40,814' and '7,5' both become '9,9'.

    Uppercase letters map to A, lowercase letters to a, digits to 9 and non-ASCII characters to u.
    Consecutive identical characters are then collapsed into one.
    """
    char_classes = translate(
        text,
        string.ascii_uppercase + string.ascii_lowercase + string.digits,
        "A" * 26 + "a" * 26 + "9" * 10,
    )
    ascii_only = regexp_replace(char_classes, r"[^\x00-\x7F]", "u")
    return regexp_replace(ascii_only, r"(?s)(.)\1++", "$1")


def fold_spelling(text: Column) -> Column:
    """Normalize the Unicode form, case and whitespace of text.

    Spark has no NFC normalization, so that step runs in a pandas UDF. Only values with non-ASCII
    characters are passed to it.
    """

    @pandas_udf("string")
    def normalize_and_lower(values: pd.Series) -> pd.Series:
        return values.map(
            lambda v: unicodedata.normalize("NFC", v).lower(), na_action="ignore"
        )

    non_ascii = when(octet_length(text) > length(text), text)
    lowercased = coalesce(normalize_and_lower(non_ascii), ascii_lower(text))
    return trim(regexp_replace(lowercased, r"[ \t\r\n\u00A0]+", " "))
