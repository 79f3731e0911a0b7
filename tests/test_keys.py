"""Tests for foreign key detection and for scaling aggregation parallelism with table size."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from fieldgauge.operators import keys as key_operators
from fieldgauge.queries import quality


def get_repartition_counts(df) -> list[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]


def test_detects_warehouse_foreign_keys(spark, tables):
    inclusions = quality.column_inclusions(spark, tables["sf0.1"]).collect()
    foreign_keys = {
        row.from_column: row.to_column for row in inclusions if row.is_foreign_key
    }
    assert (
        foreign_keys["person_rows.feed_id"]
        == foreign_keys["persons.feed_id"]
        == "feeds.feed_id"
    )
    assert "batch_reviews.faulty" in {row.from_column for row in inclusions}
    assert not {"batch_reviews.faulty", "persons.age", "person_rows.line_no"} & set(
        foreign_keys
    )


@pytest.mark.parametrize("crowd", ["-1", "NULL"])
def test_salting_spreads_skewed_key_across_partitions(spark, crowd):
    df = spark.range(0, 8000, 1, 1).selectExpr(
        "id", f"if(id % 2 = 0, {crowd}, id) AS lead"
    )
    salted_df = key_operators._repartition_with_salting(
        df, "lead", key_operators._find_skewed_values(df, "lead", 8), 8
    )
    partition_sizes = salted_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 1500
