"""DuckDB SQL equivalents of the column profiling queries."""

from fieldgauge.queries.shared_sql import (
    FIELD_NUMBERS_CTE,
    FIELD_TEXTS_CTE,
    PERSON_NUMBERS_CTE,
    PROFILE_AGGREGATES,
    TYPED_ROWS_CTE,
    VALUE_STATISTICS,
    concat_sql,
    concat_length_sql,
    numeric_summary_sql,
    statistics_sql,
    unique,
)

_DELIVERY_ORDER = "batch_id, line_no, name NULLS FIRST"
_FIELD_STATISTICS = f"""(WITH {FIELD_NUMBERS_CTE} SELECT field_name, {VALUE_STATISTICS}
    FROM (VALUES ('age'), ('salary')) AS fields(field_name) LEFT JOIN numbers USING (field_name)
    GROUP BY field_name)"""

TABLE_PROFILE = f"""WITH {TYPED_ROWS_CTE}
SELECT row_count, name_unique, name_chars, * EXCLUDE (row_count, name_unique, name_chars)
FROM (SELECT {PROFILE_AGGREGATES}, {concat_length_sql("name")} AS name_chars FROM typed)"""

# Maps each catalog table to its (numeric, string, other) column names.
_CATALOG_COLUMNS = {
    "customer": ("c_custkey c_nationkey c_acctbal", "c_name c_mktsegment", ""),
    "supplier": ("s_suppkey s_nationkey s_acctbal", "s_name", ""),
    "part": ("p_partkey p_size p_retailprice", "p_name p_brand p_type", ""),
    "orders": (
        "o_orderkey o_custkey o_totalprice",
        "o_orderstatus o_orderpriority",
        "o_orderdate",
    ),
    "lineitem": (
        "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax",
        "l_returnflag l_linestatus",
        "l_shipdate",
    ),
    "events": ("event_id user_id value", "event_type props", "ts"),
    "persons": ("person_id feed_id age salary", "name", ""),
}


def _build_column_profile_sql(table: str, column: str, kind: str) -> str:
    numeric_stats = statistics_sql(f"{column}::DOUBLE")
    metrics = {
        f"{stat}_value": ("numeric", numeric_stats[stat])
        for stat in ("sum", "avg", "min", "max")
    }
    metrics["unique_count"] = ("string", unique(column))
    metrics["joined_chars"] = ("string", concat_length_sql(column))
    exprs = (
        f"{sql if metric_kind == kind else 'NULL'} AS {name}"
        for name, (metric_kind, sql) in metrics.items()
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind,
        count(*) AS row_count, count(*) - count({column}) AS null_count, {", ".join(exprs)}
        FROM {table}"""


CATALOG_PROFILE = " UNION ALL ".join(
    _build_column_profile_sql(table, column, kind)
    for table, columns_by_kind in _CATALOG_COLUMNS.items()
    for kind, columns in zip(("numeric", "string", "other"), columns_by_kind)
    for column in columns.split()
)

CAST_NUMERIC = (
    f"WITH {TYPED_ROWS_CTE} SELECT batch_id, line_no, name, age, salary FROM typed"
)

RECORD_COUNT = "SELECT count(*) AS record_count FROM person_rows"
NUMERIC_SUM = f"SELECT field_name, sum_value FROM {_FIELD_STATISTICS}"
NUMERIC_AVG = f"SELECT field_name, avg_value FROM {_FIELD_STATISTICS}"
NUMERIC_MIN = f"SELECT field_name, min_value FROM {_FIELD_STATISTICS}"
NUMERIC_MAX = f"SELECT field_name, max_value FROM {_FIELD_STATISTICS}"
NUMERIC_COUNT = f"SELECT field_name, value_count FROM {_FIELD_STATISTICS}"

NUMERIC_PROFILE = f"""WITH {PERSON_NUMBERS_CTE}
SELECT feed_id, field_name, {VALUE_STATISTICS} FROM numbers GROUP BY feed_id, field_name"""

COERCED_NUMERIC_PROFILE = f"""WITH {FIELD_NUMBERS_CTE}, {FIELD_TEXTS_CTE}
SELECT * EXCLUDE (filled), filled - value_count AS malformed_count
FROM (SELECT feed_id, field_name, {VALUE_STATISTICS} FROM numbers GROUP BY feed_id, field_name)
JOIN (SELECT feed_id, field_name, count(*) - count(value) AS null_count, count(value) AS filled
    FROM texts GROUP BY feed_id, field_name) USING (feed_id, field_name)"""

STRING_TOTAL_COUNT = (
    "SELECT feed_id, count(*) AS total_count FROM person_rows GROUP BY feed_id"
)

STRING_DISTINCT_COUNT = " UNION ALL ".join(
    f"""SELECT '{field}' AS field_name, {unique(field)} AS unique_count, count(*) AS total_count,
        count(*) - count({field}) AS null_count FROM person_rows"""
    for field in ("name", "age", "salary")
)

STRING_PROFILE = f"""
SELECT batch_id, {concat_sql("name", "line_no, name NULLS FIRST")} AS concatenated,
    {unique("name")} AS unique_count, count(*) AS total_count
FROM person_rows GROUP BY batch_id"""

STRING_CONCAT = f"""
WITH numbered AS (
    SELECT name, row_number() OVER (ORDER BY {_DELIVERY_ORDER}) AS n FROM person_rows),
pieces AS (
    SELECT (n - 1) // 1000 + 1 AS piece_no, count(*) AS value_count, {concat_sql("name", "n")} AS joined
    FROM numbered GROUP BY piece_no)
SELECT piece_no,
    (sum(length(joined) + 2) OVER (ORDER BY piece_no) - length(joined) - 2)::BIGINT AS start_offset,
    value_count, joined
FROM pieces"""

GROUPED_STRING_CONCAT = f"""
WITH numbered AS (
    SELECT feed_id, name, row_number() OVER (PARTITION BY feed_id ORDER BY {_DELIVERY_ORDER}) AS n
    FROM person_rows),
pieces AS (
    SELECT feed_id, (n - 1) // 1000 + 1 AS piece_no, count(*) AS value_count,
        {concat_sql("name", "n")} AS joined
    FROM numbered GROUP BY feed_id, piece_no)
SELECT feed_id, piece_no,
    (sum(length(joined) + 2) OVER (PARTITION BY feed_id ORDER BY piece_no)
        - length(joined) - 2)::BIGINT AS start_offset,
    value_count, joined
FROM pieces"""

STRING_PREVIEW = f"""
SELECT feed_id, {concat_sql("name", "n")} FILTER (WHERE n <= 100) AS preview,
    count(*) > 100 AS truncated, {unique("name")} AS unique_count, count(*) AS total_count
FROM (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY {_DELIVERY_ORDER}) AS n
    FROM person_rows)
GROUP BY feed_id"""

CUSTOM_AGGREGATE = f"""WITH {FIELD_NUMBERS_CTE}
SELECT field_name, count(value) AS value_count, coalesce(sum(value * value), 0) AS sum_squares,
    coalesce(sqrt(avg(value * value)), 0) AS root_mean_square
FROM (VALUES ('age'), ('salary')) AS fields(field_name) LEFT JOIN numbers USING (field_name)
GROUP BY field_name"""

CUSTOM_AGGREGATES_TOGETHER = f"""WITH {TYPED_ROWS_CTE}
SELECT row_count AS name_count, name_nulls, name_chars, COLUMNS('^(age|salary)_')
FROM (SELECT {PROFILE_AGGREGATES}, count(*) - count(name) AS name_nulls, {concat_length_sql("name")} AS name_chars
    FROM typed)"""

CUSTOM_AGGREGATE_GROUPED = """
SELECT feed_id,
    coalesce((list(name ORDER BY length(name) DESC, name) FILTER (WHERE name IS NOT NULL))[:3], [])
        AS longest_names,
    count(*) AS unique_count, sum(n)::BIGINT AS total_count
FROM (SELECT feed_id, name, count(*) AS n FROM person_rows GROUP BY feed_id, name)
GROUP BY feed_id"""

PROFILE_REPORT = f"""WITH {TYPED_ROWS_CTE}
SELECT 1 AS position, 'name' AS field_name, 0::BIGINT AS piece_no,
    'Name aggregation: Concatenated: ' AS text
UNION ALL SELECT 1, 'name', piece_no, if(piece_no > 1, ', ', '') || joined FROM ({STRING_CONCAT})
UNION ALL SELECT 1, 'name', 9223372036854775807,
    concat(' | Unique Count: ', {unique("name")}, ' | Total Count: ', count(*)) FROM typed
UNION ALL SELECT 2, 'age', 0, 'Age aggregation: ' || {numeric_summary_sql(statistics_sql("age"))} FROM typed
UNION ALL SELECT 3, 'salary', 0,
    'Salary aggregation: ' || {numeric_summary_sql(statistics_sql("salary"))} FROM typed
"""
