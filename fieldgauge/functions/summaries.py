"""Format profiles as human-readable, one-line summaries.

Sum: 120.00 | Avg: 40.00 | Min: 30.00 | Max: 50.00 | Count: 3
Concatenated: Ann, Bob, Ann | Unique Count: 2 | Total Count: 3
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    format_string,
    java_method,
    lit,
    ltrim,
    rpad,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from fieldgauge.functions.numbers import is_finite
from fieldgauge.functions.text import NULL_LITERAL

# Templates for summaries and report line labels.
NUMBER_LABELS = {
    "sum": "Sum: ",
    "avg": " | Avg: ",
    "min": " | Min: ",
    "max": " | Max: ",
}
NUMERIC_SUMMARY_FORMAT = "%s | Count: %d"
TEXT_PREFIX = "Concatenated: "
TEXT_SUFFIX_FORMAT = " | Unique Count: %d | Total Count: %d"
LABEL_FORMAT = "%s aggregation: "

# Java 17 does not always produce a double's shortest representation. Jackson, bundled with Spark,
# has a formatter that does, in the same notation.
_DOUBLE_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.schubfach.DoubleToDecimal"


def two_decimals(number: Column) -> Column:
    """Format a double's shortest representation to two decimals, rounding half away from zero.

    The output has no exponent or thousands separator in any locale. Null is formatted as 'null'.
    """
    shortest_repr = java_method(lit(_DOUBLE_FORMATTER_CLASS), lit("toString"), number)
    return (
        when(number.isNull(), NULL_LITERAL)
        .when(is_finite(number), transform(array(shortest_repr), _to_fixed_point)[0])
        .otherwise(number.cast("string"))
    )


def _to_fixed_point(shortest_repr: Column) -> Column:
    """Round a double's string form. Values that overflow decimal are integers, so zero-pad them."""
    magnitude = ltrim(shortest_repr, lit("-"))
    digits = translate(substring_index(magnitude, "E", 1), ".", "")
    exponent = substring_index(magnitude, "E", -1).try_cast("int")
    zero_padded = concat(rpad(digits, exponent + 1, "0"), lit(".00"))
    rounded = coalesce(magnitude.try_cast("decimal(38, 2)").cast("string"), zero_padded)
    return concat(when(shortest_repr.startswith("-"), "-").otherwise(""), rounded)


def format_numeric_summary(profile: Column) -> Column:
    """Format a ``struct<sum, avg, min, max, count>`` as a summary line."""
    numbers = array(*(profile[statistic] for statistic in NUMBER_LABELS)).cast(
        "array<double>"
    )
    labels = lit(list(NUMBER_LABELS.values()))
    parts = zip_with(
        labels, numbers, lambda label, number: concat(label, two_decimals(number))
    )
    return format_string(
        NUMERIC_SUMMARY_FORMAT, array_join(parts, ""), profile["count"]
    )


def format_text_suffix(unique_count: Column | str, total_count: Column | str) -> Column:
    """Format the counts that follow the concatenated values in a text summary."""
    return format_string(TEXT_SUFFIX_FORMAT, unique_count, total_count)


def format_string_summary(profile: Column) -> Column:
    """Format a ``struct<concatenated, unique_count, total_count>`` as a summary line."""
    return concat(
        lit(TEXT_PREFIX),
        coalesce(profile["concatenated"], lit(NULL_LITERAL)),
        format_text_suffix(profile["unique_count"], profile["total_count"]),
    )


def report_label(column: str) -> str:
    """Return the prefix for a column's report line, such as 'Age aggregation: '."""
    return LABEL_FORMAT % column.capitalize()
