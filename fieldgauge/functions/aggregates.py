"""Profile statistics as aggregate expressions, for use in any ``agg`` call.

Numeric aggregates accept strings or numbers and skip null and malformed values. NaN propagates to
the sum, average, minimum and maximum. String aggregates treat null as a distinct value.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    negative,
    raise_error,
    sort_array,
    struct,
    try_divide,
    when,
)

from fieldgauge.functions.numbers import as_double, is_finite
from fieldgauge.functions.text import join_values


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def record_count() -> Column:
    """Return the row count."""
    return count(lit(1))


def numeric_count(value: Column | str) -> Column:
    """Count the values that parse as numbers."""
    return count(as_double(_column(value)))


def numeric_sum(value: Column | str, scale: int | None = None) -> Column:
    """Return the sum of the numeric values, or 0 if there are none.

    Floating-point rounding depends on summation order. If ``scale`` is set, values are summed as
    decimals with that scale, which makes the result deterministic.
    """
    number = as_double(_column(value))
    if scale is None:
        return coalesce(F.sum(number), lit(0.0))
    finite_sum = F.sum(when(is_finite(number), number.cast(f"decimal(28, {scale})")))
    non_finite_sum = F.sum(when(~is_finite(number), number))
    return coalesce(non_finite_sum, finite_sum.cast("double"), lit(0.0))


def numeric_avg(value: Column | str, scale: int | None = None) -> Column:
    """Return the mean of the numeric values, or 0 if there are none."""
    return coalesce(
        try_divide(numeric_sum(value, scale), numeric_count(value)), lit(0.0)
    )


def numeric_min(value: Column | str) -> Column:
    """Return the minimum, or null if no value is numeric. Unlike Spark's ``min``, propagate NaN."""
    return negative(F.max(negative(as_double(_column(value)))))


def numeric_max(value: Column | str) -> Column:
    """Return the maximum, or null if no value is numeric."""
    return F.max(as_double(_column(value)))


def numeric_profile(
    value: Column | str,
    scale: int | None = None,
    on_null: Literal["skip", "error"] = "skip",
) -> Column:
    """Aggregate a column into ``struct<sum, avg, min, max, count>``.

    With ``on_null="error"`` a null or malformed value fails the query instead of being skipped.
    """
    if on_null not in ("skip", "error"):
        raise ValueError(f"on_null must be 'skip' or 'error', not {on_null!r}")
    number = as_double(_column(value))
    if on_null == "error":
        number = coalesce(number, raise_error("missing or malformed number"))
    return struct(
        numeric_sum(number, scale).alias("sum"),
        numeric_avg(number, scale).alias("avg"),
        numeric_min(number).alias("min"),
        numeric_max(number).alias("max"),
        numeric_count(number).alias("count"),
    )


def string_total_count(value: Column | str) -> Column:
    """Count all values, including nulls."""
    return count(struct(value))


def string_distinct_count(value: Column | str) -> Column:
    """Return the exact distinct count. The struct wrapper keeps Spark from ignoring null."""
    return count_distinct(struct(value))


def ordered_values(
    value: Column | str, order_by: Sequence[Column | str] = ()
) -> Column:
    """Collect a group's values, including nulls, into an array sorted by ``order_by``, then value.

    The whole group is held in memory, so use this and the aggregates built on it only for bounded
    groups. ``fieldgauge.operators.concatenation`` handles groups of any size.
    """
    entry = struct(*order_by, _column(value).alias("_value"))
    return sort_array(collect_list(entry))["_value"]


def string_concat(value: Column | str, order_by: Sequence[Column | str] = ()) -> Column:
    """Concatenate a bounded group's values in order. Empty input returns an empty string."""
    return join_values(ordered_values(value, order_by))


def string_profile(
    value: Column | str, order_by: Sequence[Column | str] = ()
) -> Column:
    """Aggregate a bounded group into ``struct<concatenated, unique_count, total_count>``."""
    return struct(
        string_concat(value, order_by).alias("concatenated"),
        string_distinct_count(value).alias("unique_count"),
        string_total_count(value).alias("total_count"),
    )
