"""The quality checks, stated in DuckDB's SQL."""

from fieldgauge.queries.quality import EXPECTED_DEPENDENCIES, KEY_CANDIDATES
from fieldgauge.queries.shared_sql import (
    FIELD_NUMBERS_CTE,
    FIELD_TEXTS_CTE,
    parse_double_sql,
    statistics_sql,
    trim_sql,
)

_STATISTIC_WHEN_CLAUSES = " ".join(
    f"WHEN '{name}' THEN {sql}" for name, sql in statistics_sql("value").items()
)

PROFILE_LIMIT_CHECKS = f"""WITH {FIELD_NUMBERS_CTE},
applied AS (
    SELECT * FROM profile_limits WHERE feed_id IS NOT NULL
    UNION ALL
    SELECT limits.* REPLACE (feeds.feed_id AS feed_id)
    FROM profile_limits AS limits, feeds WHERE limits.feed_id IS NULL)
SELECT limit_id, feed_id, CASE statistic {_STATISTIC_WHEN_CLAUSES} END AS observed,
    CASE WHEN observed IS NULL THEN 'no_data'
        WHEN isnan(observed) OR (NOT isnan(lower_limit) AND observed < lower_limit)
            OR (NOT isnan(upper_limit) AND observed > upper_limit) THEN 'fail'
        ELSE 'pass' END AS status
FROM applied LEFT JOIN numbers USING (feed_id, field_name)
WHERE field_name IN ('age', 'salary') AND statistic IN ('sum', 'avg', 'min', 'max', 'count')
GROUP BY limit_id, feed_id, statistic, lower_limit, upper_limit"""

RECORD_COUNT_RECONCILIATION = """
WITH declared AS (
    SELECT batch_id, declared_rows FROM batch_log WHERE change_kind = 'put' AND batch_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY changed_at DESC, entry_id DESC) = 1)
SELECT batch_id, declared_rows, count(line_no) AS record_count,
    count(DISTINCT line_no) AS distinct_lines, record_count - distinct_lines AS repeated_rows,
    CASE WHEN declared_rows IS NULL THEN 'undeclared'
        WHEN distinct_lines < declared_rows THEN 'short'
        WHEN distinct_lines = declared_rows THEN 'complete' ELSE 'over' END AS status
FROM person_rows FULL JOIN declared USING (batch_id) GROUP BY batch_id, declared_rows"""

COLUMN_TYPE_INFERENCE = f"""WITH {FIELD_TEXTS_CTE}
SELECT feed_id, field_name,
    count(*) FILTER (WHERE class = 'null') AS null_count,
    count(*) FILTER (WHERE class = 'blank') AS blank_count,
    count(*) FILTER (WHERE class = 'integer') AS integer_count,
    count(*) FILTER (WHERE class = 'decimal') AS decimal_count,
    count(*) FILTER (WHERE class = 'text') AS text_count,
    CASE WHEN text_count > 0 THEN 'string' WHEN decimal_count > 0 THEN 'double'
        WHEN integer_count > 0 THEN 'integer' ELSE 'empty' END AS inferred_type,
    min(length(value)) AS min_length, max(length(value)) AS max_length
FROM (
    SELECT *, CASE WHEN value IS NULL THEN 'null' WHEN {trim_sql("value")} = '' THEN 'blank'
        WHEN regexp_full_match({trim_sql("value")}, '[+-]?[0-9]+') THEN 'integer'
        WHEN {parse_double_sql("value")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS class
    FROM texts)
GROUP BY feed_id, field_name"""

VALUE_PATTERNS = f"""WITH {FIELD_TEXTS_CTE},
classified AS (
    SELECT field_name, value, list_transform(regexp_extract_all(value, '(?s).'), lambda c:
        CASE WHEN c BETWEEN 'A' AND 'Z' THEN 'A' WHEN c BETWEEN 'a' AND 'z' THEN 'a'
            WHEN c BETWEEN '0' AND '9' THEN '9' WHEN unicode(c) > 127 THEN 'u' ELSE c END) AS chars
    FROM texts WHERE value IS NOT NULL)
SELECT field_name,
    coalesce(array_to_string(list_filter(chars, lambda c, i: i = 1 OR c <> chars[i - 1]), ''), '')
        AS pattern,
    count(*) AS value_count, count(DISTINCT value) AS unique_count, min(value) AS example
FROM classified GROUP BY field_name, pattern"""

TOP_VALUES = f"""WITH {FIELD_TEXTS_CTE},
counts AS (
    SELECT feed_id, field_name, value, count(*) AS value_count,
        count(*) / sum(count(*)) OVER (PARTITION BY feed_id, field_name) AS share
    FROM texts GROUP BY feed_id, field_name, value)
SELECT feed_id, field_name,
    row_number() OVER (PARTITION BY feed_id, field_name ORDER BY value_count DESC, value)::INT
        AS position,
    value, value_count, share
FROM counts WHERE value IS NOT NULL QUALIFY position <= 10"""

# DuckDB lowers letter by letter, so this differs for a final capital sigma and a dotted capital I.
NAME_VARIANTS = r"""
SELECT trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ')
        AS folded_name,
    count(*) AS spellings, sum(n)::BIGINT AS row_count,
    first(name ORDER BY n DESC, name) AS usual_spelling
FROM (SELECT name, count(*) AS n FROM person_rows WHERE name IS NOT NULL GROUP BY name)
GROUP BY folded_name HAVING folded_name <> '' AND spellings > 1"""

CANDIDATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{",".join(columns)}' AS column_set, coalesce(sum(n), 0)::BIGINT AS row_count,
        count(*) AS unique_count, count(*) FILTER (WHERE n = 1) AS single_count,
        coalesce(max(n), 0) AS largest_group, count(*) FILTER (WHERE n > 1 OR gap) = 0 AS is_key
    FROM (SELECT count(*) AS n, {" OR ".join(f"{c} IS NULL" for c in columns)} AS gap
        FROM person_rows GROUP BY {", ".join(columns)})"""
    for columns in KEY_CANDIDATES
)

MISSING_VALUE_PATTERNS = f"""
SELECT feed_id, if(name IS NULL, 'missing', 'present') AS name_status,
    if(age IS NULL, 'missing', if({parse_double_sql("age")} IS NULL, 'malformed', 'present')) AS age_status,
    if(salary IS NULL, 'missing', if({parse_double_sql("salary")} IS NULL, 'malformed', 'present'))
        AS salary_status,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY feed_id) AS share
FROM person_rows GROUP BY feed_id, name_status, age_status, salary_status"""

COLUMN_DEPENDENCIES = " UNION ALL ".join(
    f"""SELECT '{",".join(columns)}' AS determinant, '{dependent}' AS dependent,
        coalesce(sum(n), 0)::BIGINT AS row_count, count(*) FILTER (WHERE place = 1) AS group_count,
        count(*) FILTER (WHERE place = 2) AS conflicting_groups,
        coalesce(sum(n) FILTER (WHERE place > 1), 0)::BIGINT AS stray_rows
    FROM (
        SELECT count(*) AS n,
            row_number() OVER (PARTITION BY {", ".join(columns)} ORDER BY count(*) DESC) AS place
        FROM person_rows GROUP BY {", ".join(columns)}, {dependent})"""
    for columns, dependents in EXPECTED_DEPENDENCIES
    for dependent in dependents
)

_INTEGER_COLUMNS = {
    "person_rows": ("batch_id", "line_no", "feed_id"),
    "persons": ("person_id", "feed_id", "age"),
    "batch_log": ("entry_id", "batch_id", "declared_rows"),
    "batch_reviews": ("batch_id", "faulty"),
    "feeds": ("feed_id", "parent_feed_id"),
}
_INTEGER_VALUES = " UNION ".join(
    f"SELECT '{table}.{column}' AS label, {column} AS value, count(*) OVER () AS n FROM {table}"
    for table, columns in _INTEGER_COLUMNS.items()
    for column in columns
)

COLUMN_INCLUSIONS = f"""
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS size
    FROM ({_INTEGER_VALUES}) WHERE value IS NOT NULL)
SELECT *, target_rank = 1 AND target_is_key AND coverage >= 0.25 AS is_foreign_key
FROM (
    SELECT *, row_number() OVER (PARTITION BY from_column
        ORDER BY target_is_key DESC, coverage DESC, share DESC, to_column)::INTEGER AS target_rank
    FROM (
        SELECT a.label AS from_column, b.label AS to_column, a.size AS distinct_values,
            a.size - count(*) AS missing_values, count(*) / a.size AS share,
            b.size = b.n AS target_is_key, count(*) / b.size AS coverage
        FROM sets AS a JOIN sets AS b ON a.value = b.value AND a.label <> b.label
        GROUP BY a.label, b.label, a.size, b.size, b.n HAVING share >= 0.9))"""
