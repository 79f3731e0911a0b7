"""DuckDB SQL equivalents of the distribution queries."""

from fieldgauge.queries.shared_sql import (
    FIELD_NUMBERS_CTE,
    PERSON_NUMBERS_CTE,
    TYPED_ROWS_CTE,
)

NUMERIC_HISTOGRAM = f"""WITH {FIELD_NUMBERS_CTE},
placed AS (
    SELECT feed_id, field_name, min(value) OVER field AS min_value,
        max(value) OVER field AS max_value,
        if(min_value = max_value, 0,
            least(floor(20 * (value - min_value) / (max_value - min_value)), 19)) AS own_bin
    FROM numbers WHERE isfinite(value) WINDOW field AS (PARTITION BY feed_id, field_name))
SELECT feed_id, field_name, bin::INT AS bin, min_value, max_value,
    count(*) FILTER (WHERE own_bin = bin) AS value_count
FROM placed, range(20) AS bins(bin) GROUP BY feed_id, field_name, bins.bin, min_value, max_value"""

EXACT_QUANTILES = f"""WITH {FIELD_NUMBERS_CTE},
sorted AS (
    SELECT if(grouping(feed_id) = 0, 'feed', 'all') AS scope, feed_id, field_name,
        list(value ORDER BY value) AS rising
    FROM numbers WHERE isfinite(value) GROUP BY field_name, ROLLUP (feed_id))
SELECT scope, feed_id, field_name, percent,
    rising[ceil(percent * len(rising) / 100)::BIGINT] AS value, len(rising) AS value_count
FROM sorted, unnest([1, 5, 25, 50, 75, 95, 99]) AS percents(percent)"""

NUMERIC_MOMENTS = f"""WITH {PERSON_NUMBERS_CTE},
finite AS (SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM numbers),
shifted AS (SELECT *, value - max(value) OVER (PARTITION BY feed_id, field_name) AS x FROM finite),
centred AS (SELECT *, x - avg(x) OVER (PARTITION BY feed_id, field_name) AS d FROM shifted)
SELECT feed_id, field_name, count(value) AS value_count, coalesce(avg(value), 0) AS avg_value,
    if(value_count > 1, sqrt(sum(d * d) / (value_count - 1)), NULL) AS std_dev,
    if(min(d) < max(d), avg(d ^ 3) / avg(d * d) ^ 1.5, NULL) AS skew,
    if(min(d) < max(d), avg(d ^ 4) / avg(d * d) ^ 2 - 3, NULL) AS excess_kurtosis
FROM centred GROUP BY feed_id, field_name"""

AGE_SALARY_CORRELATION = f"""WITH {TYPED_ROWS_CTE},
pairs AS (
    SELECT feed_id, isfinite(age) AND isfinite(salary) AS complete,
        if(complete, age, NULL) AS x, if(complete, salary, NULL) AS y
    FROM typed)
SELECT if(grouping(feed_id) = 0, 'feed', 'all') AS scope, feed_id, count(x) AS pair_count,
    covar_samp(x, y) AS covariance,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ROLLUP (feed_id)"""

SALARY_OUTLIERS = """
WITH finite AS (SELECT * FROM persons WHERE isfinite(salary)),
fences AS (
    SELECT feed_id, rising[ceil(len(rising) / 4)::BIGINT] AS q1,
        rising[ceil(3 * len(rising) / 4)::BIGINT] AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT feed_id, list(salary ORDER BY salary) AS rising FROM finite GROUP BY feed_id))
SELECT person_id, feed_id, salary, if(salary < lower_fence, 'low', 'high') AS side,
    lower_fence, upper_fence
FROM finite JOIN fences USING (feed_id) WHERE salary NOT BETWEEN lower_fence AND upper_fence"""

CLIPPED_SALARY_PROFILE = """
WITH RECURSIVE remaining(feed_id, rounds, start_count, salaries) AS (
    SELECT feed_id, 0, count(*) FILTER (WHERE isfinite(salary)),
        coalesce(list(salary) FILTER (WHERE isfinite(salary)), [])
    FROM persons GROUP BY feed_id
    UNION ALL
    SELECT feed_id, rounds + 1, start_count, kept
    FROM (
        SELECT *, list_filter(salaries, lambda s: abs(s - mean) <= 3 * deviation) AS kept
        FROM (SELECT *, list_avg(salaries) AS mean, list_stddev_pop(salaries) AS deviation
            FROM remaining WHERE list_min(salaries) < list_max(salaries)))
    WHERE len(kept) < len(salaries))
SELECT feed_id, rounds, start_count - len(salaries) AS removed_count,
    coalesce(list_sum(salaries), 0) AS sum_value, coalesce(list_avg(salaries), 0) AS avg_value,
    list_min(salaries) AS min_value, list_max(salaries) AS max_value, len(salaries) AS value_count
FROM remaining QUALIFY rounds = max(rounds) OVER (PARTITION BY feed_id)"""
