"""Order-dependent operations on groups too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, spark_partition_id

from fieldgauge.plans.joins import LookupTable, union_all
from fieldgauge.plans.partitioning import partition_salt
from fieldgauge.plans.workspace import write_intermediate

# Maximum number of rows that one task sorts as a single window partition.
MAX_WINDOW_ROWS = 2_000_000

# Monotonic log-scale buckets, under 0.6% wide away from zero; all doubles fit in 2**18 buckets.
_LOG_BUCKET_SQL = "int(signum(value) * log2(1 + abs(value)) * 128)"


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add each weight's running total per group as ``<weight>_so_far``, including the current row.

    A plain window would sort each group in one task. Instead, the data is range-partitioned into
    equal-sized partitions, and each is offset by the total of the preceding ones. Tied rows are
    ordered arbitrarily and may be split across partitions.
    """
    # Spark samples the range boundaries, so write the result to give both readers the same split.
    ranged_df = write_intermediate(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_source")
        .drop("_source")
        .withColumn("_range", spark_partition_id())
    )
    total_cols = [f"{name}_so_far" for name in weights]
    ranged_df = ranged_df.withColumns(dict(zip(total_cols, weights.values())))

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranged_df.groupBy(*keys, "_range")
        .agg(
            *(
                F.sum(F.sum(total)).over(offset_window).alias(total)
                for total in total_cols
            )
        )
        .withColumn("_carried", lit(True))
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(
        desc("_carried"), *order_by
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        union_all([ranged_df, offsets_df])
        .repartitionById(num_partitions, "_range")
        .withColumns({total: F.sum(total).over(running_window) for total in total_cols})
        .filter("_carried IS NULL")
        .drop("_carried", "_range")
    )


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], counts: Mapping[str, str], may_matter: str
) -> DataFrame:
    """Compute the cumulative distribution of a finite ``value`` column, in selected buckets only.

    ``counts`` maps each count's name to SQL for one row's contribution. Each distinct value is
    returned with ``<count>``, ``<count>_so_far`` and its group's ``<count>_total``.

    A first pass computes the same three columns for coarse buckets, and ``may_matter`` is a SQL
    predicate over them that selects buckets. Only values in those buckets are shuffled and sorted.
    """
    bucket_keys = [*keys, "_bucket"]
    df = df.withColumn("_bucket", expr(_LOG_BUCKET_SQL))
    sum_exprs = [
        expr(f"sum({weight_sql}) AS {name}") for name, weight_sql in counts.items()
    ]

    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    buckets_df = df.groupBy(*bucket_keys).agg(*sum_exprs, expr("count(*) AS _rows"))
    buckets_df = buckets_df.selectExpr(
        "*",
        *(
            f"sum({name}) OVER ({partition_clause} ORDER BY _bucket) AS {name}_so_far"
            for name in counts
        ),
        *(f"sum({name}) OVER ({partition_clause}) AS {name}_total" for name in counts),
    )
    selected_df = buckets_df.withColumn("_picked", expr(may_matter)).filter("_picked")
    offset_exprs = (f"{name}_so_far - {name} AS _before_{name}" for name in counts)
    total_cols = [f"{name}_total" for name in counts]
    lookup = LookupTable(
        selected_df.selectExpr(*bucket_keys, "_rows", *offset_exprs, *total_cols),
        bucket_keys,
    )

    values_df = lookup.join(df).groupBy(*lookup.table.columns, "value").agg(*sum_exprs)
    if lookup.table.filter(f"_rows > {MAX_WINDOW_ROWS}").isEmpty():
        bucket_window = Window.partitionBy(*bucket_keys).orderBy("value")
        values_df = values_df.withColumns(
            {f"{name}_so_far": F.sum(name).over(bucket_window) for name in counts}
        )
    else:
        values_df = add_running_totals(
            values_df, bucket_keys, ["value"], {name: col(name) for name in counts}
        )
    cumulative_exprs = (
        f"_before_{name} + {name}_so_far AS {name}_so_far" for name in counts
    )
    return values_df.selectExpr(*keys, "value", *counts, *cumulative_exprs, *total_cols)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in a ``position`` column.

    Rows are ranked within salt buckets first, so a group's final task processes at most ``n``
    rows per bucket regardless of the group's size.
    """

    def take_top_n(input_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return input_df.withColumn("position", position).filter(col("position") <= n)

    candidates_df = take_top_n(
        df.withColumn("_lane", partition_salt()), [*keys, "_lane"]
    )
    return take_top_n(candidates_df.drop("_lane"), keys)
