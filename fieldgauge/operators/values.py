"""Profiling of raw text values: types, patterns, frequencies, spelling variants and missing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, initcap, length, lit, when

from fieldgauge.functions.aggregates import record_count
from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.numbers import as_double, value_class
from fieldgauge.functions.text import fold_spelling, value_shape
from fieldgauge.operators.fields import unpivot_fields
from fieldgauge.plans.joins import join_null_safe
from fieldgauge.plans.ordering import get_top_n_per_group

_VALUE_CLASSES = ("null", "blank", "integer", "decimal", "text")


def infer_types(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Infer each column's narrowest type, with counts per value class and min/max lengths."""
    group_cols = [*keys, "field_name"]
    classified_df = unpivot_fields(df, columns, keys).select(
        *group_cols,
        value_class(col("value")).alias("class"),
        length("value").alias("length"),
    )
    type_sql = """CASE WHEN text_count > 0 THEN 'string' WHEN decimal_count > 0 THEN 'double'
        WHEN integer_count > 0 THEN 'integer' ELSE 'empty' END AS inferred_type"""
    return (
        classified_df.groupBy(*group_cols)
        .agg(
            *(
                expr(f"count_if(class = '{name}') AS {name}_count")
                for name in _VALUE_CLASSES
            ),
            expr("bigint(min(length)) AS min_length"),
            expr("bigint(max(length)) AS max_length"),
        )
        .selectExpr(
            *group_cols,
            *(f"{name}_count" for name in _VALUE_CLASSES),
            type_sql,
            "min_length",
            "max_length",
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``value_count`` of each non-null ``value`` in each column."""
    values_df = unpivot_fields(df, columns, keys).filter("value IS NOT NULL")
    # Spark omits literal grouping keys from the shuffle, so use one for a single column's name.
    field_col = (
        lit(columns[0]).alias("field_name") if len(columns) == 1 else "field_name"
    )
    return values_df.groupBy(*keys, field_col, "value").agg(
        record_count().alias("value_count")
    )


def count_value_patterns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count total and distinct values per ``pattern``, with the smallest value as an example.

    Patterns are computed once per distinct value rather than once per row.
    """
    return (
        value_counts(df, columns, keys)
        .groupBy(*keys, "field_name", value_shape(col("value")).alias("pattern"))
        .agg(
            F.sum("value_count").alias("value_count"),
            record_count().alias("unique_count"),
            F.min("value").alias("example"),
        )
    )


def get_most_frequent_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), n: int = 10
) -> DataFrame:
    """Return each column's ``n`` most frequent non-null values and their ``share`` of group rows."""
    group_cols = [*keys, "field_name"]
    top_df = get_top_n_per_group(
        value_counts(df, columns, keys), group_cols, [desc("value_count"), "value"], n
    )
    row_counts_df = df.groupBy(*keys).agg(record_count().alias("rows"))
    row_counts_df = row_counts_df.withColumn("field_name", explode(lit(list(columns))))
    return join_null_safe(top_df, row_counts_df, group_cols).selectExpr(
        *group_cols, "position", "value", "value_count", "value_count / rows AS share"
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values with multiple spellings that differ only in case, whitespace or Unicode form.

    ``usual_spelling`` is the most frequent spelling, with ties broken by the smallest value.
    """
    # To reduce shuffle size, encode a spelling as '=' if it equals the capitalised normalised text.
    # Prefix the others with '<' or '>' to preserve the sort order of a value's spellings.
    encode_sql = """CASE WHEN value = capitalised THEN '='
        ELSE concat(if(value < capitalised, '<', '>'), value) END AS spelling"""
    decode_sql = "if(usual = '=', initcap(folded), substr(usual, 2)) AS usual_spelling"
    return (
        value_counts(df, [column])
        .withColumn("folded", fold_spelling(col("value")))
        .withColumn("capitalised", initcap("folded"))
        .selectExpr("folded", "value_count", encode_sql)
        .groupBy("folded")
        .agg(
            record_count().alias("spellings"),
            F.sum("value_count").alias("row_count"),
            expr("min(struct(-value_count, spelling)).spelling AS usual"),
        )
        # With two predicates, Spark would push the first below the aggregation and normalise twice.
        .filter("if(folded = '', 0, spellings) > 1")
        .selectExpr("folded", "spellings", "row_count", decode_sql)
    )


def count_missing_patterns(
    df: DataFrame,
    text_cols: Sequence[str],
    numeric_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count the rows with each missing-value pattern, and their ``share`` of the group.

    ``<column>_status`` is 'missing' for null, 'malformed' for a numeric value that cannot be
    parsed, and 'present' otherwise.
    """
    status_cols = []
    for column in (*text_cols, *numeric_cols):
        value = col(quoted(column))
        status = when(value.isNull(), "missing")
        if column in numeric_cols:
            status = status.when(as_double(value).isNull(), "malformed")
        status_cols.append(status.otherwise("present").alias(f"{column}_status"))
    patterns_df = df.groupBy(*keys, *status_cols).agg(record_count().alias("row_count"))
    group_row_count = F.sum("row_count").over(Window.partitionBy(*keys))
    return patterns_df.withColumn("share", col("row_count") / group_row_count)
