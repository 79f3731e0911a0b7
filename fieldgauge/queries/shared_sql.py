"""DuckDB SQL fragments shared by multiple queries."""

# Accepted numeric formats, matched after trimming characters up to U+0020.
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"
_NON_FINITE_PATTERN = r"(?i)nan|[+-]?inf(inity)?"


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing characters up to U+0020."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_double_sql(expr: str) -> str:
    """Build SQL that parses a string as a double, returning null if it is invalid."""
    trimmed = trim_sql(expr)
    return f"""CASE
        WHEN regexp_full_match({trimmed}, '{_NUMBER_PATTERN}') THEN rtrim({trimmed}, 'dDfF')::DOUBLE
        WHEN regexp_full_match({trimmed}, '{_NON_FINITE_PATTERN}') THEN {trimmed}::DOUBLE END"""


def unique(expr: str) -> str:
    """Build SQL for a distinct count that treats null as a value."""
    return f"(count(DISTINCT {expr}) + (count(*) > count({expr}))::BIGINT)"


def min_sql(expr: str) -> str:
    """Build SQL that returns the minimum, or NaN if any value is NaN."""
    return f"CASE WHEN bool_or(isnan({expr})) THEN 'NaN'::DOUBLE ELSE min({expr}) END"


def concat_sql(expr: str, order_by: str) -> str:
    """Build SQL that concatenates values in order, rendering nulls as ``'null'``."""
    return f"string_agg(coalesce({expr}, 'null'), ', ' ORDER BY {order_by})"


def concat_length_sql(expr: str) -> str:
    """Build SQL for the length of the concatenated values, including separators."""
    return f"coalesce(sum(length(coalesce({expr}, 'null')) + 2) - 2, 0)::BIGINT"


def statistics_sql(expr: str) -> dict[str, str]:
    """Build SQL for the sum, average, minimum, maximum and count of a double expression."""
    return {
        "sum": f"coalesce(sum({expr}), 0)",
        "avg": f"coalesce(sum({expr}) / count({expr}), 0)",
        "min": min_sql(expr),
        "max": f"max({expr})",
        "count": f"count({expr})",
    }


def format_decimal_sql(expr: str) -> str:
    """Build SQL that formats a double's shortest decimal form, rounded half up to two places."""
    return f"""CASE WHEN ({expr}) IS NULL THEN 'null' WHEN isnan({expr}) THEN 'NaN'
        ELSE if(signbit({expr}), '-', '') || if(isinf({expr}), 'Infinity',
            abs({expr})::VARCHAR::DECIMAL(38, 2)::VARCHAR) END"""


def numeric_summary_sql(stats: dict[str, str]) -> str:
    """Build SQL that formats the ``statistics_sql`` expressions as a one-line summary."""
    total, mean, minimum, maximum = (
        format_decimal_sql(stats[s]) for s in ("sum", "avg", "min", "max")
    )
    return f"""concat('Sum: ', {total}, ' | Avg: ', {mean}, ' | Min: ', {minimum},
        ' | Max: ', {maximum}, ' | Count: ', {stats["count"]})"""


VALUE_STATISTICS = ", ".join(
    f"{sql} AS {'value_count' if name == 'count' else f'{name}_value'}"
    for name, sql in statistics_sql("value").items()
)

# Profile aggregates. ``present`` is true for source rows and null for unmatched outer join rows.
PROFILE_AGGREGATES = """count(present) AS row_count,
    count(DISTINCT name) + (count(present) > count(name))::BIGINT AS name_unique, """ + ", ".join(
    f"{sql} AS {field}_{name}"
    for field in ("age", "salary")
    for name, sql in statistics_sql(field).items()
)

TYPED_ROWS_CTE = f"""typed AS (
    SELECT * REPLACE ({parse_double_sql("age")} AS age, {parse_double_sql("salary")} AS salary), true AS present,
        written_at::DATE AS day, date_trunc('month', written_at)::DATE AS month
    FROM person_rows)"""

FIELD_NUMBERS_CTE = f"""{TYPED_ROWS_CTE}, numbers AS (
    SELECT feed_id, 'age' AS field_name, age AS value FROM typed
    UNION ALL SELECT feed_id, 'salary', salary FROM typed)"""

PERSON_NUMBERS_CTE = """numbers AS (
    SELECT feed_id, 'age' AS field_name, age::DOUBLE AS value FROM persons
    UNION ALL SELECT feed_id, 'salary', salary FROM persons)"""

FIELD_TEXTS_CTE = """texts AS (
    SELECT feed_id, 'name' AS field_name, name AS value FROM person_rows
    UNION ALL SELECT feed_id, 'age', age FROM person_rows
    UNION ALL SELECT feed_id, 'salary', salary FROM person_rows)"""
