"""Brute-force DuckDB SQL equivalents of the rollup queries."""

from fieldgauge.queries.shared_sql import PROFILE_AGGREGATES, TYPED_ROWS_CTE

PROFILE_CUBE = f"""WITH {TYPED_ROWS_CTE}
SELECT ['feed_month', 'feed', 'month', 'all'][grouping(feed_id, month) + 1] AS scope,
    feed_id, month, {PROFILE_AGGREGATES}
FROM typed GROUP BY CUBE (feed_id, month)"""

PROFILE_BY_AGE_BAND = f"""WITH {TYPED_ROWS_CTE}
SELECT CASE WHEN age IS NULL OR isnan(age) OR age < 0 THEN -1 WHEN age >= 100 THEN 100
    ELSE floor(age)::INT // 10 * 10 END AS age_band, {PROFILE_AGGREGATES}
FROM typed GROUP BY age_band"""

RUNNING_PROFILE = f"""WITH {TYPED_ROWS_CTE}
SELECT day, name_unique - lag(name_unique, 1, 0) OVER (ORDER BY day) AS new_names, * EXCLUDE (day)
FROM (
    SELECT days.day, {PROFILE_AGGREGATES}
    FROM (SELECT DISTINCT day FROM typed) AS days JOIN typed ON typed.day <= days.day
    GROUP BY days.day)"""

ROLLING_WEEK_PROFILE = f"""WITH {TYPED_ROWS_CTE}
SELECT days.feed_id, days.day, {PROFILE_AGGREGATES}
FROM (SELECT DISTINCT feed_id, day FROM typed) AS days
JOIN typed ON typed.feed_id = days.feed_id AND typed.day BETWEEN days.day - 6 AND days.day
GROUP BY days.feed_id, days.day"""

MONTHLY_PROFILE_DRIFT = f"""WITH {TYPED_ROWS_CTE},
sides AS (
    SELECT feed_id, (month + to_months(lag))::DATE AS month, lag = 0 AS current, name,
        if(isfinite(salary), salary, NULL) AS salary
    FROM typed, (VALUES (0), (1)) AS lags(lag)),
volumes AS (
    SELECT feed_id, month, count(*) FILTER (WHERE current) AS row_count,
        count(*) FILTER (WHERE NOT current) AS previous_row_count,
        coalesce(avg(salary) FILTER (WHERE current), 0) AS salary_avg,
        coalesce(avg(salary) FILTER (WHERE NOT current), 0) AS previous_salary_avg
    FROM sides GROUP BY feed_id, month),
turnover AS (
    SELECT feed_id, month, count(*) FILTER (WHERE is_new) AS new_names,
        count(*) FILTER (WHERE is_lost) AS lost_names
    FROM (SELECT feed_id, month, bool_and(current) AS is_new, bool_and(NOT current) AS is_lost
        FROM sides GROUP BY feed_id, month, name)
    GROUP BY feed_id, month),
distances AS (
    SELECT feed_id, month, max(abs(gap)) AS salary_distance
    FROM (
        SELECT feed_id, month,
            sum(current::INT) OVER upto / nullif(sum(current::INT) OVER whole, 0)
            - sum(1 - current::INT) OVER upto / nullif(sum(1 - current::INT) OVER whole, 0) AS gap
        FROM sides WHERE salary IS NOT NULL
        WINDOW whole AS (PARTITION BY feed_id, month),
            upto AS (PARTITION BY feed_id, month ORDER BY salary))
    GROUP BY feed_id, month)
SELECT feed_id, month, row_count, previous_row_count, new_names, lost_names, salary_avg,
    previous_salary_avg, salary_distance
FROM volumes JOIN turnover USING (feed_id, month) LEFT JOIN distances USING (feed_id, month)
WHERE row_count > 0 AND previous_row_count > 0"""

FEED_NAME_OVERLAP = """
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id) AS size
    FROM (SELECT DISTINCT feed_id, name FROM person_rows WHERE name IS NOT NULL))
SELECT a.feed_id AS feed_a, b.feed_id AS feed_b, a.size AS names_a, b.size AS names_b,
    count(*) AS shared_names, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets AS a JOIN sets AS b ON a.name = b.name AND a.feed_id < b.feed_id
GROUP BY a.feed_id, b.feed_id, a.size, b.size"""

FEED_TREE_PROFILES = f"""
WITH RECURSIVE subtrees(root, member) AS (
    SELECT feed_id, feed_id FROM feeds
    UNION SELECT root, feed_id FROM subtrees JOIN feeds ON parent_feed_id = member),
{TYPED_ROWS_CTE}
SELECT root AS feed_id, count(DISTINCT member) AS subtree_feeds, {PROFILE_AGGREGATES}
FROM subtrees LEFT JOIN typed ON typed.feed_id = member GROUP BY root"""
