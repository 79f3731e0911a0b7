"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from fieldgauge.queries.csv_files_sql import PROFILE_WITHOUT_COPIES
from fieldgauge.queries.shared_sql import (
    PROFILE_AGGREGATES,
    TYPED_ROWS_CTE,
    parse_double_sql,
)

STREAM_CSV_PROFILE = f"""
SELECT * EXCLUDE (scope, file_count) FROM ({PROFILE_WITHOUT_COPIES}) WHERE scope = 'all_files'"""

STREAM_FEED_PROFILES = f"WITH {TYPED_ROWS_CTE} SELECT feed_id, {PROFILE_AGGREGATES} FROM typed GROUP BY feed_id"

STREAM_DAILY_PROFILES = f"""WITH {TYPED_ROWS_CTE},
marked AS (SELECT *, received_at > written_at + INTERVAL 24 HOURS AS late FROM typed)
SELECT feed_id, day, count(*) FILTER (WHERE late) AS late_rows, {PROFILE_AGGREGATES}
FROM (SELECT * FROM marked WHERE NOT late
    UNION ALL BY NAME SELECT feed_id, day, late FROM marked WHERE late)
GROUP BY feed_id, day"""

STREAM_FIRST_DELIVERY_PROFILES = f"""
WITH kept AS (
    SELECT * FROM person_rows
    QUALIFY row_number() OVER (PARTITION BY batch_id, line_no
        ORDER BY received_at, feed_id, name NULLS FIRST, age NULLS FIRST, salary NULLS FIRST) = 1)
SELECT feed_id, {PROFILE_AGGREGATES}
FROM (SELECT * REPLACE ({parse_double_sql("age")} AS age, {parse_double_sql("salary")} AS salary), true AS present
    FROM kept)
GROUP BY feed_id"""

STREAM_NAME_DICTIONARY = """
SELECT name, count(*) AS row_count, min(written_at)::DATE AS first_day,
    max(written_at)::DATE AS last_day
FROM person_rows WHERE name IS NOT NULL GROUP BY name"""
