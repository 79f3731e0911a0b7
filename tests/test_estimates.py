"""Tests that approximate queries stay within their documented error bounds."""

import bisect
import math
import statistics
from collections import Counter

import pytest

from fieldgauge.operators.sketches import frequent_values
from fieldgauge.queries.rollups_sql import PROFILE_CUBE
from fieldgauge.queries.shared_sql import unique

SCOPE_COLUMNS_SQL = "if(grouping(feed_id) = 0, 'feed', 'all'), feed_id, field_name"
GROUP_BY_ROLLUP_SQL = "GROUP BY field_name, ROLLUP (feed_id)"


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def folder(request, tables):
    return tables[request.param]


def assert_close_counts(result, exact_counts):
    estimated = {tuple(row[:3]): row[3:] for row in result.collect()}
    assert estimated.keys() == exact_counts.keys()
    for group, (row_count, distinct_count) in exact_counts.items():
        assert estimated[group][0] == row_count
        assert abs(estimated[group][1] - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        assert min(row_count, 1) <= estimated[group][1] <= row_count


def assert_frequency_estimates(estimates, counts):
    total = counts.total()
    assert {row[0] for row in estimates} >= {
        value for value, n in counts.items() if n >= total / 1000
    }
    for value, estimate, row_count in estimates:
        assert row_count == total
        assert counts[value] >= total / 2000
        assert abs(estimate - counts[value]) <= total / 2000


@pytest.mark.parametrize("splits", [1, 16])
@pytest.mark.parametrize("frequent", ["id < 60000", "id >= 240000"])
def test_finds_values_at_frequency_threshold_among_many_rare_values(
    spark, splits, frequent
):
    value_expr = f"if({frequent}, concat('\U00020bb7', id div 300), string(id)) AS v"
    values_df = spark.range(0, 300_000, 1, splits).selectExpr(value_expr)
    counts = Counter(values_df.toArrow()["v"].to_pylist())
    assert_frequency_estimates(frequent_values(values_df, "v").collect(), counts)
