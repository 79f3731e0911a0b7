"""DuckDB SQL equivalents of the queries on stored states."""

from fieldgauge.queries.shared_sql import (
    PROFILE_AGGREGATES,
    TYPED_ROWS_CTE,
    min_sql,
    numeric_summary_sql,
)

# Deduplicate by state_id and replace empty state structs with null.
_STATES_CTE = """states AS (
    SELECT DISTINCT ON (state_id) state_id, run_id, feed_id,
        if(name_state.n > 0, name_state, NULL) AS names,
        if(age_state.n > 0, age_state, NULL) AS age,
        if(salary_state.n > 0, salary_state, NULL) AS salary
    FROM saved_states)"""

_MERGE_AGGREGATES = """coalesce(sum(names.n), 0)::BIGINT AS row_count,
    coalesce(len(list_distinct(flatten(list(names.uniq)))), 0)
        + coalesce(bool_or(names.has_null), false)::BIGINT AS name_unique, """ + ", ".join(
    f"""coalesce(sum({field}.total), 0) AS {field}_sum,
        coalesce(sum({field}.total) / sum({field}.n), 0) AS {field}_avg,
        {min_sql(f"{field}.lowest")} AS {field}_min, max({field}.highest) AS {field}_max,
        coalesce(sum({field}.n), 0)::BIGINT AS {field}_count"""
    for field in ("age", "salary")
)

_LIVE_FILES_CTE = """live AS (
    SELECT file_path, batch_id FROM batch_log WHERE change_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, entry_id DESC) = 1
        AND change_kind = 'put')"""

MERGE_PROFILES = f"""WITH {_STATES_CTE}
SELECT run_id,
    if(count(names) > count(names.joined), NULL,
        coalesce(string_agg(names.joined, ', ' ORDER BY state_id), '')) AS concatenated,
    {_MERGE_AGGREGATES}
FROM states GROUP BY run_id"""

TREE_MERGE_PROFILES = f"""WITH {_STATES_CTE}
SELECT if(grouping(feed_id) = 0, 'feed', 'all') AS scope, feed_id, {_MERGE_AGGREGATES}
FROM states GROUP BY ROLLUP (feed_id)"""

_FINALIZED_STATISTICS = {
    "sum": "if(state IS NULL, 0, state.total)",
    "avg": "if(state IS NULL, 0, state.total / state.n)",
    "min": "state.lowest",
    "max": "state.highest",
    "count": "coalesce(state.n, 0)",
}

FORMAT_NUMERIC_SUMMARY = f"""WITH {_STATES_CTE}
SELECT state_id, field_name, {numeric_summary_sql(_FINALIZED_STATISTICS)} AS summary
FROM (SELECT state_id, 'age' AS field_name, age AS state FROM states
    UNION ALL SELECT state_id, 'salary', salary FROM states)"""

FORMAT_STRING_SUMMARY = f"""WITH {_STATES_CTE}
SELECT state_id, concat(
    'Concatenated: ', if(names IS NULL, '', coalesce(names.joined, 'null')),
    ' | Unique Count: ',
    coalesce(len(list_distinct(names.uniq)), 0) + coalesce(names.has_null, false)::BIGINT,
    ' | Total Count: ', coalesce(names.n, 0)) AS summary
FROM states"""

INCREMENTAL_FEED_PROFILES = f"""WITH {_STATES_CTE}, {TYPED_ROWS_CTE}
SELECT feed_id, {_MERGE_AGGREGATES}
FROM (
    SELECT feed_id, names, age, salary FROM states
    UNION ALL
    SELECT feed_id,
        struct_pack(joined := name, uniq := [name], has_null := name IS NULL, n := 1),
        struct_pack(total := age, lowest := age, highest := age, n := (age IS NOT NULL)::BIGINT),
        struct_pack(total := salary, lowest := salary, highest := salary,
            n := (salary IS NOT NULL)::BIGINT)
    FROM typed)
GROUP BY feed_id"""

PROFILE_BACKFILL_RESUME = f"""WITH {TYPED_ROWS_CTE}
SELECT received_at::DATE AS day, {PROFILE_AGGREGATES} FROM typed GROUP BY received_at::DATE"""

PROFILE_STORE_UPSERT = f"""WITH {TYPED_ROWS_CTE}, {_LIVE_FILES_CTE}
SELECT file_path, batch_id, {PROFILE_AGGREGATES}
FROM live LEFT JOIN typed USING (batch_id) GROUP BY file_path, batch_id"""

CURRENT_FEED_PROFILES = f"""WITH {TYPED_ROWS_CTE}, {_LIVE_FILES_CTE}
SELECT feed_id, count(DISTINCT batch_id) AS live_batches, {PROFILE_AGGREGATES}
FROM typed SEMI JOIN live USING (batch_id) GROUP BY feed_id"""
