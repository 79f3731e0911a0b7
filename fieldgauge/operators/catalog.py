"""Profile tables whose schemas are not known in advance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.text import joined_length
from fieldgauge.operators.spec import MIN_SQL
from fieldgauge.plans.joins import union_all

_DOUBLE_CAST_SQL = "double({0})"
_NULL_STATISTICS_SQL = ", ".join(["double(NULL)"] * 4)
# SQL for the sum, average, minimum, maximum and character count, by column type category.
_AGGREGATES = {
    "numeric": f"""coalesce(sum({_DOUBLE_CAST_SQL}), 0D), coalesce(avg({_DOUBLE_CAST_SQL}), 0D),
        {MIN_SQL.format(_DOUBLE_CAST_SQL)}, max({_DOUBLE_CAST_SQL}), bigint(NULL)""",
    "string": f"{_NULL_STATISTICS_SQL}, coalesce(sum(length({{0}})), 0)",
    "other": f"{_NULL_STATISTICS_SQL}, bigint(NULL)",
}
_STATISTICS = ("sum_value", "avg_value", "min_value", "max_value")


def profile_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row for each column of each named table.

    Integer and floating-point columns get the numeric profile, string columns the text profile,
    and other types only row and null counts. Metrics that do not apply are null. String values
    from all tables go through a single shuffle, the only one of significant size.
    """
    # Index columns across all tables to avoid shuffling table and column names with each value.
    table_names = []
    column_names = []
    metric_dfs = []
    value_dfs = []
    for name, table in tables.items():
        fields = dict(enumerate(table.schema, start=len(column_names)))
        metric_dfs.append(_column_metrics(table, fields))
        value_dfs.append(_unpivot_text_columns(table, fields))
        table_names += [name] * len(fields)
        column_names += table.columns

    distinct_counts = union_all(value_dfs).distinct().groupBy("column_no").count()
    count_cols = (col(name) for name in ("chars", "null_count", "row_count"))
    return (
        union_all(metric_dfs)
        .join(distinct_counts, "column_no", "left")
        .select(
            get(lit(table_names), "column_no").alias("table_name"),
            get(lit(column_names), "column_no").alias("column_name"),
            "kind",
            "row_count",
            "null_count",
            *_STATISTICS,
            expr("if(kind = 'string', coalesce(count, 0), NULL) AS unique_count"),
            joined_length(*count_cols).alias("joined_chars"),
        )
    )


def _type_category(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType | FloatType | DoubleType):
        return "numeric"
    return "string" if isinstance(field.dataType, StringType) else "other"


def _column_metrics(table: DataFrame, fields: Mapping[int, StructField]) -> DataFrame:
    def build_row_sql(index: int, field: StructField) -> str:
        column = quoted(field.name)
        category = _type_category(field)
        counts = f"count(*), count(*) - count({column})"
        return (
            f"{index}, '{category}', {counts}, {_AGGREGATES[category].format(column)}"
        )

    rows_sql = ", ".join(build_row_sql(*item) for item in fields.items())
    aliases = ", ".join(
        ("column_no", "kind", "row_count", "null_count", *_STATISTICS, "chars")
    )
    return table.selectExpr(f"stack({len(fields)}, {rows_sql}) AS ({aliases})")


def _unpivot_text_columns(
    table: DataFrame, fields: Mapping[int, StructField]
) -> DataFrame:
    exprs = [
        f"{index}, {quoted(f.name)}"
        for index, f in fields.items()
        if _type_category(f) == "string"
    ]
    if not exprs:
        return table.limit(0).selectExpr("0 AS column_no", "'' AS value")
    return table.selectExpr(
        f"stack({len(exprs)}, {', '.join(exprs)}) AS (column_no, value)"
    )
