"""Schema validation and column mapping for CSV files with unexpected column layouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_zip,
    col,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    size,
    when,
)

from fieldgauge.functions.aggregates import record_count
from fieldgauge.functions.csv_text import field_value, split_fields
from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.numbers import as_double, value_class
from fieldgauge.functions.text import ascii_lower
from fieldgauge.operators.spec import MAX_SQL, MIN_SQL
from fieldgauge.sources.csv_input import CsvInput


def bind_by_header(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace each ``line`` with its parsed fields, matched to ``header`` case-insensitively.

    Duplicate column names resolve to the leftmost match. Fields missing from the header are null.
    """
    split_df = lines.withColumn("_fields", split_fields("line")).drop("line")
    indices = {field: (_header_position(field) - 1).cast("int") for field in fields}
    values = {
        field: field_value(get("_fields", index)) for field, index in indices.items()
    }
    return split_df.withColumns(values).drop("_fields")


def is_missing_from_header(field: str) -> Column:
    """Return whether a field is missing from a record's ``header``."""
    return _header_position(field) == 0


def _header_position(field: str) -> Column:
    return array_position("header", ascii_lower(lit(field)))


def records_by_header(source: CsvInput) -> DataFrame:
    """Return each record's ``file_id``, ``record_no`` and fields, mapped by its file's header."""
    records = bind_by_header(
        source.lines(numbered=True, with_header=True), source.fields
    )
    return records.select("file_id", "record_no", *map(quoted, source.fields))


def discover_columns(source: CsvInput) -> DataFrame:
    """Profile every ``column_name`` found in any header, both as text and as numbers.

    A column's metrics cover the records of the ``file_count`` files that contain it. The files are
    scanned once, and each distinct value is parsed as a number once.
    """
    fields = F.slice(split_fields("line"), 1, size("header")).alias("field")
    lines = source.all_lines().select(
        "record_no", col("header").alias("column_name"), fields
    )
    is_record = col("record_no") > 0
    value = col("value")
    value_counts = (
        lines.select("record_no", inline(arrays_zip("column_name", "field")))
        .groupBy(
            "column_name", when(is_record, field_value(col("field"))).alias("value")
        )
        .agg(count_if(is_record).alias("times"), count_if(~is_record).alias("headers"))
        .withColumn(
            "x", when(value_class(value).isin("integer", "decimal"), as_double(value))
        )
    )
    sum_sql = "ifnull(sum(x * times), 0)"
    count_sql = "ifnull(sum(times) FILTER (WHERE x IS NOT NULL), 0)"
    statistics = {
        "file_count": "sum(headers)",
        "row_count": "sum(times)",
        "null_count": "sum(times) FILTER (WHERE value IS NULL)",
        "unique_count": "count_if(times > 0)",
        "value_count": count_sql,
        "sum_value": sum_sql,
        "avg_value": f"ifnull(try_divide({sum_sql}, {count_sql}), 0)",
        "min_value": MIN_SQL.format("x"),
        "max_value": MAX_SQL.format("x"),
    }
    by_column = value_counts.filter("column_name IS NOT NULL").groupBy("column_name")
    return by_column.agg(*(expr(sql).alias(name) for name, sql in statistics.items()))


def column_values(source: CsvInput) -> DataFrame:
    """Return ``file_id``, 1-based ``field_no`` and ``value`` for each non-empty field.

    Fields beyond the last header column are ignored.
    """
    fields = F.slice(split_fields("line"), 1, size("header"))
    exploded = source.lines(with_header=True).select("file_id", posexplode(fields))
    return exploded.select(
        "file_id", expr("pos + 1L AS field_no"), field_value(col("col")).alias("value")
    ).filter("value IS NOT NULL")


def audit_headers(source: CsvInput) -> DataFrame:
    """Compare each file's header with the expected fields and check its records' field counts."""
    by_width = source.lines().groupBy(
        "file_id", size(split_fields("line")).alias("width")
    )
    files = source.files().select("file_id").join(source.headers(), "file_id", "left")

    header = col("header")
    expected = lit([name.lower() for name in source.fields])
    status = (
        when(header.isNull(), "empty")
        .when(header == expected, "ok")
        .when(size(array_except(expected, header)) > 0, "missing_columns")
        .when(size(header) == len(source.fields), "reordered")
        .otherwise("extra_columns")
    )
    count_conditions = {
        "record_count": "true",
        "short_records": "width < size(header)",
        "long_records": "width > size(header)",
    }
    return (
        files.join(by_width.agg(record_count().alias("records")), "file_id", "left")
        .groupBy(
            "file_id",
            expr("coalesce(header, array()) AS header_fields"),
            status.alias("status"),
        )
        .agg(
            *(
                expr(f"coalesce(sum(records) FILTER (WHERE {condition}), 0) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def validate_records(
    lines: DataFrame, fields: Sequence[str], numeric_fields: Sequence[str]
) -> DataFrame:
    """Return each line's ``file_id``, ``raw_line``, typed fields and first rejection ``reason``.

    The reason is 'wrong_width' for an unexpected field count, 'bad_<field>' for a non-null but
    malformed number, or null for a valid record.
    """
    text_exprs = {
        f"_text_{i}": field_value(get("_fields", i)) for i in range(len(fields))
    }
    text_cols = dict(zip(fields, map(col, text_exprs)))
    typed_cols = {
        name: as_double(text) if name in numeric_fields else text
        for name, text in text_cols.items()
    }
    reason = when(size("_fields") != len(fields), "wrong_width")
    for name in numeric_fields:
        is_malformed = text_cols[name].isNotNull() & col(quoted(name)).isNull()
        reason = reason.when(is_malformed, f"bad_{name}")
    return (
        lines.select("file_id", col("line").alias("raw_line"))
        .withColumn("_fields", split_fields("raw_line"))
        .withColumns(text_exprs)
        .withColumns(typed_cols)
        .select("file_id", "raw_line", *map(quoted, fields), reason.alias("reason"))
    )
