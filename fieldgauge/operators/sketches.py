"""Approximate aggregations whose state stays small regardless of input size.

Sketches are first merged per salt bucket (``_lane``), so that a group present in every input
partition does not send all of its partial sketches to one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    stddev_samp,
    struct,
    xxhash64,
)

from fieldgauge.functions.aggregates import record_count
from fieldgauge.functions.identifiers import quoted
from fieldgauge.operators.distributions import PERCENTS
from fieldgauge.operators.fields import cast_to_finite, aggregate_per_field
from fieldgauge.operators.rollups import (
    Scopes,
    explode_scopes,
    scope_keys,
    with_grand_total,
)
from fieldgauge.plans.partitioning import partition_salt

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
KLL_SIZE = 2000


def distinct_sketches(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` and a ``total_count`` for each group and column.

    Values are hashed first, because the sketch would otherwise skip nulls and empty strings.
    """
    sketch_exprs = {
        column: struct(
            hll_sketch_agg(xxhash64(quoted(column)), HLL_BITS).alias("sketch"),
            record_count().alias("total_count"),
        )
        for column in columns
    }
    partial_df = aggregate_per_field(
        df.withColumn("_lane", partition_salt()), sketch_exprs, [*keys, "_lane"]
    )
    return merge_distinct_sketches(partial_df, keys)


def merge_distinct_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the sketches for each group and column, counting overlapping values once."""
    return sketches_df.groupBy(*keys, "field_name").agg(
        hll_union_agg("sketch", True).alias("sketch"),
        expr("coalesce(sum(total_count), 0) AS total_count"),
    )


def distinct_estimates(
    sketches_df: DataFrame, columns: Sequence[str], scopes: Scopes
) -> DataFrame:
    """Compute ``total_count`` and ``unique_estimate`` per column and scope from sketches alone."""
    keys = ["scope", *scope_keys(scopes)]
    filtered_df = sketches_df.filter(col("field_name").isin(*columns))
    scoped_df = with_grand_total(explode_scopes(filtered_df, scopes), scopes, columns)
    estimate_sql = "least(coalesce(hll_sketch_estimate(sketch), 0), total_count) AS unique_estimate"
    return merge_distinct_sketches(scoped_df, keys).selectExpr(
        *keys, "field_name", "total_count", estimate_sql
    )


def quantile_estimates(
    df: DataFrame,
    columns: Sequence[str],
    scopes: Scopes,
    percents: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Estimate percentiles at each scope. Each ``estimate`` is one of the finite input values."""
    keys = scope_keys(scopes)
    sketch_exprs = {
        column: struct(
            kll_sketch_agg_double(quoted(column), KLL_SIZE).alias("sketch"),
            count(quoted(column)).alias("value_count"),
        )
        for column in columns
    }
    salted_df = cast_to_finite(df, columns).withColumn("_lane", partition_salt())
    partial_df = aggregate_per_field(salted_df, sketch_exprs, [*keys, "_lane"]).filter(
        "value_count > 0"
    )

    group_columns = ["scope", *keys, "field_name"]
    ranks = lit([percent / 100 for percent in percents])
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", KLL_SIZE), ranks
    )
    estimate_map = map_from_arrays(lit(list(percents)), "estimates")
    return (
        explode_scopes(partial_df, scopes)
        .groupBy(*group_columns)
        .agg(estimates.alias("estimates"), F.sum("value_count").alias("value_count"))
        .select(
            *group_columns,
            explode(estimate_map).alias("percent", "estimate"),
            "value_count",
        )
    )


def frequent_values(df: DataFrame, column: str, share: float = 0.001) -> DataFrame:
    """Find each ``value`` that makes up at least ``share`` of the ``value_count`` non-null rows.

    Uses a Misra-Gries sketch with ``10 / share`` counters. ``count_estimate`` never undercounts,
    and overcounts by less than ``share / 2`` of the rows. No value below ``share / 2`` is returned.
    """
    num_counters = math.ceil(10 / share)
    values_df = df.selectExpr(f"{quoted(column)} AS value").filter("value IS NOT NULL")
    partial_df = (
        values_df.withColumn("_lane", partition_salt())
        .groupBy("_lane")
        .agg(
            expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            record_count().alias("value_count"),
        )
    )
    # Unlike a global aggregate, grouping by a constant yields no row (so no sketch) on empty input.
    merged_df = partial_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("value_count").alias("value_count"),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_counters}))", "value_count"
        )
        .filter(col("count") / col("value_count") >= share)
        .selectExpr("item AS value", "count AS count_estimate", "value_count")
    )


def sampled_estimates(
    df: DataFrame,
    columns: Sequence[str],
    row_id: Sequence[Column | str],
    sampling_factor: int = 10,
) -> DataFrame:
    """Estimate count, mean, sum and standard error of the mean from a sample.

    About one in ``sampling_factor`` rows is selected by a hash of ``row_id``, which must be unique.
    The same input therefore gives the same sample on any cluster, regardless of partitioning.
    """
    is_sampled = xxhash64(*row_id) < -(2**63) + (2**64 - 1) // sampling_factor
    statistics = {
        column: struct(
            count(quoted(column)).alias("sample_count"),
            coalesce(avg(quoted(column)), lit(0.0)).alias("avg_estimate"),
            stddev_samp(quoted(column)).alias("std_dev"),
        )
        for column in columns
    }
    return aggregate_per_field(
        cast_to_finite(df.filter(is_sampled), columns), statistics
    ).selectExpr(
        "field_name",
        "sample_count",
        f"sample_count * {sampling_factor} AS count_estimate",
        "avg_estimate",
        f"avg_estimate * (sample_count * {sampling_factor}) AS sum_estimate",
        "try_divide(std_dev, sqrt(sample_count)) AS standard_error",
    )
