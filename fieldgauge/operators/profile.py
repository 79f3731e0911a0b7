"""Core profiling: exact distinct counts for text columns and statistics for numeric columns.

A *tally* is a DataFrame of partial aggregates. For each group it holds one row of metrics, plus
one row per distinct text value (``text_field``, ``text_value``). Because distinct values are
stored as rows rather than arrays, merging tallies is an ordinary aggregation: it combines
map-side, distributes a large group across tasks by value, and can spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, spark_partition_id

from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.text import joined_length
from fieldgauge.operators.spec import SUM_SQL, STATISTICS, ProfileSpec
from fieldgauge.plans.joins import union_all

PARTIAL_AGGREGATE_KEYS = ("text_field", "text_value")


def profile(
    df: DataFrame, spec: ProfileSpec, keys: Sequence[str] = (), one_scan: bool = False
) -> DataFrame:
    """Profile each group, or the whole table. See ``tally`` for ``one_scan``.

    The result has the keys, the counters, ``row_count``, ``<text>_unique`` and
    ``<numeric>_sum``, ``_avg``, ``_min``, ``_max`` and ``_count``. Null and malformed numbers are
    skipped. If there are no valid numbers, min and max are null and the other statistics are 0.
    NaN propagates to every statistic except the count.
    """
    return finish_tally(tally(df, spec, keys, one_scan), spec, keys)


def profile_table(
    df: DataFrame, text: Sequence[str], numeric: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Profile a table in one scan, adding each text column's concatenated length as ``_chars``."""
    length_counters = {f"{c}_chars": f"length({quoted(c)})" for c in text}
    null_counters = {f"{c}_nulls": f"{quoted(c)} IS NULL" for c in text}
    profiles_df = profile(
        df,
        ProfileSpec(text, numeric, counters=length_counters | null_counters),
        keys,
        one_scan=True,
    )
    columns: list[Column | str] = [*map(quoted, keys), "row_count"]
    for c in text:
        counts = (
            col(quoted(name)) for name in (f"{c}_chars", f"{c}_nulls", "row_count")
        )
        columns += [quoted(f"{c}_unique"), joined_length(*counts).alias(f"{c}_chars")]
    return profiles_df.select(
        *columns, *(quoted(f"{c}_{s}") for c in numeric for s in STATISTICS)
    )


def profile_partitions(df: DataFrame, spec: ProfileSpec) -> DataFrame:
    """Profile each input partition by ``partition_id``, including empty partitions."""
    keys = ["partition_id"]
    partition_ids_df = df.sparkSession.range(df.rdd.getNumPartitions())
    tagged_df = df.withColumn("partition_id", spark_partition_id())
    partial_df = tally(tagged_df, spec, keys, one_scan=True)
    placeholder_df = partition_ids_df.selectExpr("int(id) AS partition_id")
    return finish_tally(union_all([partial_df, placeholder_df]), spec, keys)


def tally(
    df: DataFrame, spec: ProfileSpec, keys: Sequence[str] = (), one_scan: bool = False
) -> DataFrame:
    """Compute the partial aggregates for each group.

    By default the metrics and each text column use separate scans, which keeps shuffled rows
    narrow and still reads each column of a columnar table once. Set ``one_scan`` when reading
    dominates the cost, as it does for CSV.
    """
    if one_scan:
        grouped = to_partial_aggregates(df, spec, keys).groupBy(
            *map(quoted, keys), *PARTIAL_AGGREGATE_KEYS
        )
        return grouped.agg(*metric_merge_exprs(spec))
    filtered_df = df.filter(f"bigint({spec.weight}) > 0") if spec.weight else df
    value_dfs = (
        to_distinct_value_rows(filtered_df, column, keys) for column in spec.text
    )
    return union_all([to_metric_rows(figures(df, spec, keys)), *value_dfs])


def to_metric_rows(metrics_df: DataFrame) -> DataFrame:
    """Convert metrics to partial aggregate rows, with null ``text_field`` and ``text_value``."""
    return metrics_df.selectExpr(
        "*", *(f"string(NULL) AS {name}" for name in PARTIAL_AGGREGATE_KEYS)
    )


def to_distinct_value_rows(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Return each group's distinct values of a text column as partial aggregate rows."""
    values_df = df.selectExpr(
        *map(quoted, keys), f"string({quoted(column)}) AS text_value"
    ).distinct()
    return values_df.withColumn("text_field", lit(column))


def to_partial_aggregates(
    df: DataFrame, spec: ProfileSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into partial aggregates: one metrics row and one row per text column."""
    text_exprs = [
        f"string({quoted(column)}) AS _text_{i}" for i, column in enumerate(spec.text)
    ]
    field_names = array(lit(None).cast("string"), *map(lit, spec.text))
    exploded_df = df.selectExpr(*map(quoted, keys), *text_exprs, *spec.inputs()).select(
        "*", posexplode(field_names).alias("_slot", "text_field")
    )
    if spec.weight:
        exploded_df = exploded_df.filter("_slot = 0 OR _weight > 0")
    when_clauses = "".join(
        f" WHEN {i + 1} THEN _text_{i}" for i in range(len(spec.text))
    )
    return exploded_df.selectExpr(
        *map(quoted, keys),
        "text_field",
        f"CASE _slot WHEN 0 THEN string(NULL){when_clauses} END AS text_value",
        *(
            f"if(_slot = 0, {m.of_row}, NULL) AS {quoted(m.name)}"
            for m in spec.figures()
        ),
    )


def merge_tallies(
    partial_df: DataFrame, spec: ProfileSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates by ``keys``, which may be a subset of the original grouping keys."""
    group_columns = [quoted(key) for key in keys]
    metrics_df = (
        partial_df.filter("text_field IS NULL")
        .groupBy(*group_columns)
        .agg(*metric_merge_exprs(spec))
    )
    values_df = (
        partial_df.filter("text_field IS NOT NULL")
        .select(*group_columns, *PARTIAL_AGGREGATE_KEYS)
        .distinct()
    )
    return union_all([metrics_df, values_df])


def finish_tally(
    merged_df: DataFrame, spec: ProfileSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Build final profiles from partial aggregates that are already merged by ``keys``."""
    return assemble_profiles([add_unique_count_flags(merged_df, spec)], spec, keys)


def add_unique_count_flags(merged_df: DataFrame, spec: ProfileSpec) -> DataFrame:
    """Add 0/1 ``<text>_unique`` flags to merged partial aggregates; they sum to distinct counts."""
    field = col("text_field")
    return merged_df.withColumns(
        {f"{c}_unique": (field == c).cast("bigint") for c in spec.text}
    )


def figures(
    df: DataFrame, spec: ProfileSpec, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's metrics and any extra aggregates, without the distinct values."""
    metric_exprs = (
        f"{m.merge_rule.format(m.of_row)} AS {quoted(m.name)}" for m in spec.figures()
    )
    grouped = df.selectExpr("*", *spec.inputs()).groupBy(*map(quoted, keys))
    return grouped.agg(*map(expr, metric_exprs), *extra_aggs)


def metric_merge_exprs(spec: ProfileSpec, window: str | None = None) -> list[Column]:
    """Return the aggregate expressions that merge metrics over a group or a SQL window."""
    over_clause = f" OVER ({window})" if window else ""
    merge_rules = (
        (quoted(metric.name), metric.merge_rule) for metric in spec.figures()
    )
    return [
        expr(f"{rule.format(name)}{over_clause} AS {name}")
        for name, rule in merge_rules
    ]


def assemble_profiles(
    partial_dfs: Sequence[DataFrame], spec: ProfileSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Build profiles from DataFrames that each hold some metrics or ``<text>_unique`` counts.

    Include a DataFrame with only the key columns to report groups that have no rows.
    """
    unique_counts = (quoted(f"{column}_unique") for column in spec.text)
    agg_exprs = [
        *metric_merge_exprs(spec),
        *(expr(f"{SUM_SQL.format(c)} AS {c}") for c in unique_counts),
    ]
    group_columns = [quoted(key) for key in keys]
    return (
        union_all(partial_dfs)
        .groupBy(*group_columns)
        .agg(*agg_exprs)
        .selectExpr(*group_columns, *spec.results())
    )
