"""Column relationships: candidate keys, functional dependencies and inclusion dependencies."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from fieldgauge.functions.aggregates import record_count
from fieldgauge.functions.identifiers import quoted
from fieldgauge.operators.fields import unpivot_fields
from fieldgauge.operators.overlap import value_overlap
from fieldgauge.operators.sketches import frequent_values
from fieldgauge.plans.joins import union_all
from fieldgauge.plans.partitioning import partition_salt, estimate_num_partitions

# A cell is one dependent column of one row. Each goes through four hash tables in the same task.
_DEPENDENCY_CELLS_PER_TASK = 500_000
# A row has one key per column set. Each key goes through three hash tables in the same task.
_KEYS_PER_TASK = 2_000_000 // 3


def profile_candidate_keys(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Measure how close each column set is to being a unique key.

    Rows are grouped by each column set, treating nulls as equal. ``is_key`` is true if the set has
    no duplicates and no nulls. Sets with the same partition column share one shuffle.
    The row count and skewed values are computed eagerly to bound the work per task.
    """
    num_partitions = estimate_num_partitions(df, _KEYS_PER_TASK / len(column_sets))
    get_skewed = cache(lambda column: _find_skewed_values(df, column, num_partitions))
    sets_by_column = _group_sets_by_partition_column(
        column_sets, lambda column: sum(get_skewed(column).values()) < 0.5
    )
    size_dfs = [
        _group_sizes(df, sets, column, get_skewed(column), num_partitions)
        for column, sets in sets_by_column.items()
    ]
    placeholder_df = df.sparkSession.range(0, len(column_sets), 1, 1).selectExpr(
        "int(id) AS _set", "0L AS _size", "0L AS _groups", "false AS _has_null"
    )
    labels = lit([",".join(column_set) for column_set in column_sets])
    return (
        union_all([*size_dfs, placeholder_df])
        .groupBy("_set")
        .agg(
            get(labels, "_set").alias("column_set"),
            expr("sum(_size * _groups) AS row_count"),
            expr("sum(_groups) AS unique_count"),
            expr("sum(if(_size = 1, _groups, 0)) AS single_count"),
            expr("max(_size) AS largest_group"),
            expr("max(_size) <= 1 AND NOT bool_or(_has_null) AS is_key"),
        )
        .drop("_set")
    )


def _find_skewed_values(
    df: DataFrame, column: str, num_partitions: int
) -> dict[int, float]:
    """Map the hash of each skewed value, including null, to its estimated fraction of the rows.

    The skew threshold is a quarter of an average partition, clamped to between 0.01% and 0.1% of
    the table so that the result stays bounded at any table size.
    """
    min_share = 1 / min(max(4 * num_partitions, 1000), 10_000)
    frequent_df = frequent_values(
        df.select(xxhash64(quoted(column)).alias("hash")), "hash", min_share
    )
    return {
        row.value: row.count_estimate / row.value_count for row in frequent_df.collect()
    }


def _group_sets_by_partition_column(
    column_sets: Sequence[Sequence[str]], is_well_distributed: Callable[[str], bool]
) -> dict[str, dict[int, Sequence[str]]]:
    """Group the indexed column sets by partition column, preferring the first well-distributed one.

    A set that would need its own shuffle uses the partition column of its widest superset.
    """
    candidates = [
        column_set or _distinct_columns(column_sets) for column_set in column_sets
    ]
    partition_columns = [
        next(filter(is_well_distributed, columns), columns[0]) for columns in candidates
    ]
    sets_by_column = {}
    for set_id, (column_set, partition_column) in enumerate(
        zip(column_sets, partition_columns)
    ):
        if partition_columns.count(partition_column) == 1:
            superset_ids = (
                i
                for i, other in enumerate(column_sets)
                if set(column_set) <= set(other)
            )
            partition_column = partition_columns[
                max(superset_ids, key=lambda i: len(column_sets[i]))
            ]
        sets_by_column.setdefault(partition_column, {})[set_id] = column_set
    return sets_by_column


def _group_sizes(
    df: DataFrame,
    column_sets: Mapping[int, Sequence[str]],
    partition_column: str,
    skewed_hashes: Iterable[int],
    num_partitions: int,
) -> DataFrame:
    """Count the ``_groups`` of each ``_size`` per ``_set``, flagging null keys in ``_has_null``.

    If a set contains ``partition_column``, each of its groups is fully aggregated in one task.
    Skewed values, and sets without that column, yield partial counts that a second shuffle merges.
    """
    columns = _distinct_columns([[partition_column], *column_sets.values()])
    quoted_columns = [quoted(c) for c in columns]

    def is_in_set(column: str) -> Column:
        return col("_set").isin(
            [set_id for set_id in column_sets if column in column_sets[set_id]]
        )

    key_columns = (when(is_in_set(c), col(quoted(c))).alias(c) for c in columns)
    has_null = reduce(or_, (is_in_set(c) & isnull(quoted(c)) for c in columns))
    # Strings that are equal under a collation can hash to different partitions.
    is_collated = (
        "collate"
        in df.select(quoted(partition_column)).schema[0].dataType.simpleString()
    )
    is_complete = is_in_set(partition_column) & isnull("_lane") & lit(not is_collated)
    partial_df = (
        _repartition_with_salting(
            df.select(*quoted_columns), partition_column, skewed_hashes, num_partitions
        )
        .withColumn("_set", explode(lit(list(column_sets))))
        .groupBy("_place", "_set", is_complete.alias("_whole"), *key_columns)
        .agg(record_count().alias("_size"))
    )
    # Null out the keys of complete groups, so each task shuffles only one row per group size.
    complete_size = expr("if(_whole, _size, NULL) AS _whole_size")
    merge_keys = (expr(f"if(_whole, NULL, {name})") for name in quoted_columns)
    return (
        partial_df.groupBy(
            "_set", has_null.alias("_has_null"), complete_size, *merge_keys
        )
        .agg(F.sum("_size").alias("_rows"), record_count().alias("_parts"))
        .selectExpr(
            "_set",
            "coalesce(_whole_size, _rows) AS _size",
            "if(_whole_size IS NULL, 1, _parts) AS _groups",
            "_has_null",
        )
    )


def _repartition_with_salting(
    df: DataFrame,
    partition_column: str,
    skewed_hashes: Iterable[int],
    num_partitions: int,
) -> DataFrame:
    """Repartition by a hash of ``partition_column``, adding the partition key as ``_place``.

    Rows with a skewed value are salted across all partitions instead. The salt, ``_lane``, is null
    for all other rows.
    """
    column_hash = xxhash64(quoted(partition_column))
    salted_hash = xxhash64(*map(quoted, df.columns), "_lane")
    salted_df = df.withColumn(
        "_lane", when(column_hash.isin(list(skewed_hashes)), partition_salt())
    )
    partition_key = when(isnull("_lane"), column_hash).otherwise(salted_hash)
    return salted_df.repartition(num_partitions, partition_key).withColumn(
        "_place", partition_key
    )


def _distinct_columns(column_sets: Iterable[Sequence[str]]) -> list[str]:
    return list(
        dict.fromkeys(column for column_set in column_sets for column in column_set)
    )


def profile_functional_dependencies(
    df: DataFrame, determinant: Sequence[str], dependents: Sequence[str]
) -> DataFrame:
    """Measure how well ``determinant`` functionally determines each dependent, in a single scan.

    Rows are grouped by the determinant. ``conflicting_groups`` counts groups with more than one
    value of a dependent (null counts as a value), and ``stray_rows`` is the minimum number of rows
    to remove for the dependency to hold. Duplicate rows are pre-aggregated before the shuffle, and
    all dependents share one partitioning. The input is counted eagerly so that larger tables get
    more partitions rather than larger ones.
    """
    group_columns = [quoted(c) for c in determinant]
    dependent_columns = [quoted(c) for c in dependents]
    explode_sql = f"explode(sequence(0, {len(dependents) - 1})) AS _dependent"
    dependent_values = (
        expr(f"if(_dependent = {i}, {column}, NULL)")
        for i, column in enumerate(dependent_columns)
    )
    num_partitions = estimate_num_partitions(
        df, _DEPENDENCY_CELLS_PER_TASK / len(dependents)
    )
    groups_df = (
        df.groupBy(*group_columns, *dependent_columns)
        .agg(record_count().alias("_rows"))
        .repartition(num_partitions, *group_columns)
        .selectExpr("*", explode_sql)
        .groupBy(*group_columns, "_dependent", *dependent_values)
        .agg(F.sum("_rows").alias("_rows"))
        .groupBy(*group_columns, "_dependent")
        .agg(expr("sum(_rows) AS _size"), expr("sum(_rows) - max(_rows) AS _strays"))
    )
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(explode_sql)
    return (
        union_all([groups_df, placeholder_df])
        .groupBy("_dependent")
        .agg(
            lit(",".join(determinant)).alias("determinant"),
            get(lit(list(dependents)), "_dependent").alias("dependent"),
            expr("coalesce(sum(_size), 0) AS row_count"),
            expr("count(_size) AS group_count"),
            expr("count_if(_strays > 0) AS conflicting_groups"),
            expr("coalesce(sum(_strays), 0) AS stray_rows"),
        )
        .drop("_dependent")
    )


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], min_share: float = 0.9, min_coverage: float = 0.25
) -> DataFrame:
    """Find integer columns with at least ``min_share`` of their distinct values in another column.

    Small integers often overlap by chance, so each pair also reports whether the target is a
    unique key of its table (``target_is_key``) and the fraction of target values referenced
    (``coverage``). ``target_rank`` orders each column's targets, keys first and then by coverage.
    ``is_foreign_key`` is true for the top-ranked target if it is a key with at least
    ``min_coverage``; ``missing_values`` then counts the orphaned values. Columns are labelled
    'table.column'.
    """
    unpivoted_dfs, row_count_dfs = [], []
    for table_name, df in tables.items():
        if columns := [
            f.name for f in df.schema if isinstance(f.dataType, IntegralType)
        ]:
            label = concat(lit(f"{table_name}."), "field_name")
            unpivoted_dfs.append(
                unpivot_fields(df, columns).withColumn("field_name", label)
            )
            labels = explode(lit([f"{table_name}.{column}" for column in columns]))
            row_count_dfs.append(
                df.agg(record_count().alias("rows")).withColumn("to_column", labels)
            )
    if not unpivoted_dfs:
        raise ValueError("none of the tables has an integer column")
    directed_pairs_sql = """
        stack(2, group_a, group_b, values_a, values_b, group_b, group_a, values_b, values_a)
        AS (from_column, to_column, distinct_values, targets)"""
    rank_window = Window.partitionBy("from_column").orderBy(
        desc("target_is_key"), desc("coverage"), desc("share"), "to_column"
    )
    is_eligible_target = col("target_is_key") & (col("coverage") >= min_coverage)
    return (
        value_overlap(union_all(unpivoted_dfs), "value", "field_name")
        .selectExpr(directed_pairs_sql, "shared_values")
        .join(union_all(row_count_dfs), "to_column")
        .selectExpr(
            "from_column",
            "to_column",
            "distinct_values",
            "distinct_values - shared_values AS missing_values",
            "shared_values / distinct_values AS share",
            "targets = rows AS target_is_key",
            "shared_values / targets AS coverage",
        )
        .filter(col("share") >= min_share)
        .withColumn("target_rank", row_number().over(rank_window))
        .withColumn("is_foreign_key", (col("target_rank") == 1) & is_eligible_target)
    )
