"""DuckDB SQL equivalents of the CSV queries."""

from fieldgauge.queries.shared_sql import (
    PROFILE_AGGREGATES,
    VALUE_STATISTICS,
    concat_sql,
    concat_length_sql,
    parse_double_sql,
    numeric_summary_sql,
    statistics_sql,
    unique,
)

_CSV_RECORDS_CTE = r"""
file_lines AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '[\r\n]'),
        lambda line: NOT regexp_full_match(line, '[\x00-\x20]*')) AS lines
    FROM csv_files),
split_lines AS (
    SELECT file_id, record_no, list_transform(
        regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field)) AS fields
    FROM (SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
        FROM file_lines)),
headers AS (
    SELECT file_id, list_transform(fields, lambda field: translate(trim(field, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS header
    FROM split_lines WHERE record_no = 0),
records AS (
    SELECT *, nullif(fields[1], '') AS name, nullif(fields[2], '') AS age,
        nullif(fields[3], '') AS salary
    FROM split_lines WHERE record_no > 0)"""

_TYPED_RECORDS_CTE = f"""{_CSV_RECORDS_CTE}, typed AS (
    SELECT * REPLACE ({parse_double_sql("age")} AS age, {parse_double_sql("salary")} AS salary), true AS present
    FROM records)"""

_AGE_SUMMARY = numeric_summary_sql(statistics_sql("age"))
_SALARY_SUMMARY = numeric_summary_sql(statistics_sql("salary"))
_CONCATENATED_NAMES = f"""coalesce({concat_sql("name", "file_id, record_no")} FILTER (WHERE present), '')"""

CSV_SCAN = (
    f"WITH {_CSV_RECORDS_CTE} SELECT file_id, record_no, name, age, salary FROM records"
)

PROJECT_COLUMNS = f"""WITH {_CSV_RECORDS_CTE}
SELECT file_id, record_no,
    nullif(fields[list_position(header, 'name')], '') AS name,
    nullif(fields[list_position(header, 'age')], '') AS age,
    nullif(fields[list_position(header, 'salary')], '') AS salary
FROM records JOIN headers USING (file_id)"""

HEADER_AUDIT = f"""WITH {_CSV_RECORDS_CTE}
SELECT file_id, coalesce(header, []) AS header_fields,
    CASE WHEN header IS NULL THEN 'empty'
        WHEN header = ['name', 'age', 'salary'] THEN 'ok'
        WHEN list_sort(header) = ['age', 'name', 'salary'] THEN 'reordered'
        WHEN list_has_all(header, ['name', 'age', 'salary']) THEN 'extra_columns'
        ELSE 'missing_columns' END AS status,
    count(record_no) AS record_count,
    count(*) FILTER (WHERE len(fields) < len(header)) AS short_records,
    count(*) FILTER (WHERE len(fields) > len(header)) AS long_records
FROM csv_files LEFT JOIN headers USING (file_id) LEFT JOIN records USING (file_id)
GROUP BY file_id, header"""

CSV_PROFILE_SUMMARY = f"""WITH {_TYPED_RECORDS_CTE}
SELECT count(*) AS record_count, {unique("name")} AS name_unique,
    {concat_length_sql("name")} AS name_chars, {_AGE_SUMMARY} AS age_agg, {_SALARY_SUMMARY} AS salary_agg
FROM typed"""

CSV_PROFILE_REPORT = f"""
SELECT position, line, length(line) + if(position = 1, name_chars - 3, 0) AS line_chars
FROM (
    SELECT name_chars, unnest([1, 2, 3]) AS position, unnest([
        concat('Name aggregation: Concatenated: ... | Unique Count: ', name_unique,
            ' | Total Count: ', record_count),
        'Age aggregation: ' || age_agg,
        'Salary aggregation: ' || salary_agg]) AS line
    FROM ({CSV_PROFILE_SUMMARY}))"""

_TYPED_BY_HEADER_CTE = f"""typed AS (
    SELECT * REPLACE ({parse_double_sql("age")} AS age, {parse_double_sql("salary")} AS salary), true AS present
    FROM ({PROJECT_COLUMNS}))"""

CSV_SUMMARY_BY_HEADER = f"""WITH {_TYPED_BY_HEADER_CTE}, audit AS ({HEADER_AUDIT})
SELECT field_name, summary,
    length(summary) + if(field_name = 'name', name_chars - 3, 0) AS summary_chars,
    n AS record_count,
    (SELECT coalesce(sum(record_count), 0)::BIGINT FROM audit
        WHERE NOT list_contains(header_fields, field_name)) AS unbound_records
FROM (
    SELECT count(*) AS n, {concat_length_sql("name")} AS name_chars,
        unnest(['name', 'age', 'salary']) AS field_name,
        unnest([
            concat('Concatenated: ... | Unique Count: ', {unique("name")},
                ' | Total Count: ', count(*)),
            {_AGE_SUMMARY}, {_SALARY_SUMMARY}]) AS summary
    FROM typed)"""

CSV_CONSOLIDATION = f"""WITH {_TYPED_BY_HEADER_CTE}
SELECT feed_id, source_files, row_count, name_unique, name_chars, COLUMNS('^(age|salary)_')
FROM (
    SELECT feed_id, count(DISTINCT file_id) AS source_files, {PROFILE_AGGREGATES},
        coalesce(sum(length(coalesce(name, 'null')) + 2) FILTER (WHERE present) - 2, 0)::BIGINT
            AS name_chars
    FROM csv_files LEFT JOIN typed USING (file_id) GROUP BY feed_id)"""

CSV_COLUMN_DISCOVERY = f"""WITH {_CSV_RECORDS_CTE},
cells AS (
    SELECT file_id, column_name, record_no,
        nullif(fields[list_position(header, column_name)], '') AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM headers)
    LEFT JOIN records USING (file_id))
SELECT column_name, COLUMNS('_count$'), COLUMNS('_value$')
FROM (
    SELECT column_name, count(DISTINCT file_id) AS file_count, count(record_no) AS row_count,
        count(record_no) - count(cell) AS null_count,
        count(DISTINCT cell) + (count(record_no) > count(cell))::BIGINT AS unique_count,
        {VALUE_STATISTICS}
    FROM (SELECT *, {parse_double_sql("cell")} AS value FROM cells) GROUP BY column_name)"""

DIRECTORY_PROFILES = f"""WITH {_TYPED_RECORDS_CTE}
SELECT dir_path,
    concat('Concatenated: ', {_CONCATENATED_NAMES}, ' | Unique Count: ',
        count(DISTINCT name) + (count(present) > count(name))::BIGINT,
        ' | Total Count: ', count(present)) AS name_agg,
    {_AGE_SUMMARY} AS age_agg, {_SALARY_SUMMARY} AS salary_agg, count(present) AS record_count
FROM csv_files LEFT JOIN typed USING (file_id) GROUP BY dir_path"""

STRICT_DIRECTORY_PROFILES = f"""WITH {_TYPED_RECORDS_CTE}
SELECT dir_path, if(bad_records > 0, 'failed', 'ok') AS status, record_count, bad_records,
    first_bad[1] AS first_bad_file_id, first_bad[2] AS first_bad_record_no,
    if(bad_records = 0, age_agg, NULL) AS age_agg,
    if(bad_records = 0, salary_agg, NULL) AS salary_agg
FROM (
    SELECT dir_path, count(present) AS record_count, count(*) FILTER (WHERE bad) AS bad_records,
        min([file_id, record_no]) FILTER (WHERE bad) AS first_bad,
        {_AGE_SUMMARY} AS age_agg, {_SALARY_SUMMARY} AS salary_agg
    FROM csv_files
    LEFT JOIN (SELECT *, age IS NULL OR salary IS NULL AS bad FROM typed) USING (file_id)
    GROUP BY dir_path)"""

CSV_LOAD_WITH_QUARANTINE = f"""WITH {_TYPED_RECORDS_CTE}
SELECT file_id, count(outcome) AS record_count,
    count(*) FILTER (WHERE outcome = 'loaded') AS loaded,
    count(*) FILTER (WHERE outcome = 'wrong_width') AS wrong_width,
    count(*) FILTER (WHERE outcome = 'bad_age') AS bad_age,
    count(*) FILTER (WHERE outcome = 'bad_salary') AS bad_salary,
    coalesce(sum(salary) FILTER (WHERE outcome = 'loaded'), 0) AS salary_sum
FROM csv_files LEFT JOIN (
    SELECT *, CASE WHEN len(fields) <> 3 THEN 'wrong_width'
        WHEN fields[2] <> '' AND age IS NULL THEN 'bad_age'
        WHEN fields[3] <> '' AND salary IS NULL THEN 'bad_salary' ELSE 'loaded' END AS outcome
    FROM typed) USING (file_id)
GROUP BY file_id"""

_STATE_FIELD_TO_STATISTIC = {
    "total": "sum",
    "lowest": "min",
    "highest": "max",
    "n": "count",
}
_NUMERIC_STATES = ", ".join(
    f"{statistics_sql(field)[statistic]} AS {field}_{state_field}"
    for field in ("age", "salary")
    for state_field, statistic in _STATE_FIELD_TO_STATISTIC.items()
)

PARTIAL_PROFILE = f"""WITH {_TYPED_RECORDS_CTE}
SELECT file_id, {_CONCATENATED_NAMES} AS name_joined, list_sort(list_distinct(list(name))) AS name_uniq,
    count(present) > count(name) AS name_has_null, count(present) AS name_n, {_NUMERIC_STATES}
FROM csv_files LEFT JOIN typed USING (file_id) GROUP BY file_id"""

PROFILE_WITHOUT_COPIES = f"""WITH {_TYPED_RECORDS_CTE}
SELECT 'all_files' AS scope, count(DISTINCT file_id) AS file_count, {PROFILE_AGGREGATES}
FROM csv_files LEFT JOIN typed USING (file_id)
UNION ALL
SELECT 'originals', count(DISTINCT file_id), {PROFILE_AGGREGATES}
FROM (SELECT min(file_id) AS file_id FROM csv_files GROUP BY csv_text)
LEFT JOIN typed USING (file_id)"""

FILLED_COLUMNS = f"""WITH {_CSV_RECORDS_CTE}
SELECT DISTINCT file_id, field_no
FROM (SELECT *, generate_subscripts(header, 1) AS field_no
    FROM records JOIN headers USING (file_id))
WHERE fields[field_no] <> ''"""
