"""Profiles at multiple aggregation levels, such as subtotals and a grand total.

Metrics for coarser groups are rolled up from the finest-grained groups. Distinct counts are not
additive, and computing them level by level would shuffle every value once per level. Instead,
values are shuffled once to find the set of finest-grained groups (``places``) that each occurs
in, and the counts for all levels are derived from those sets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, get, lit, when

from fieldgauge.functions.aggregates import record_count
from fieldgauge.functions.identifiers import quoted
from fieldgauge.operators.profile import assemble_profiles, figures
from fieldgauge.operators.spec import ProfileSpec
from fieldgauge.plans.joins import union_all

# Named grouping sets: maps each report level to its grouping keys. No keys means a grand total.
Scopes = Mapping[str, Sequence[str]]


def scope_keys(scopes: Scopes) -> list[str]:
    """Return the distinct grouping keys across all scopes."""
    return list(dict.fromkeys(key for keys in scopes.values() for key in keys))


def explode_scopes(df: DataFrame, scopes: Scopes) -> DataFrame:
    """Repeat each row once per ``scope``, nulling out the keys that the scope does not group by."""
    scope = col("scope")
    masked_keys = {
        key: when(
            scope.isin([name for name in scopes if key in scopes[name]]), col(key)
        )
        for key in scope_keys(scopes)
    }
    return df.withColumn("scope", explode(lit(list(scopes)))).withColumns(masked_keys)


def with_grand_total(
    scoped_df: DataFrame, scopes: Scopes, fields: Sequence[str] = ()
) -> DataFrame:
    """Add a row of nulls to each grand-total scope, so that it is reported even for empty input.

    If ``fields`` are given, one such row is added per ``field_name``.
    """
    placeholder_df = scoped_df.sparkSession.range(0, 1, 1, 1).drop("id")
    if fields:
        placeholder_df = placeholder_df.withColumn(
            "field_name", explode(lit(list(fields)))
        )
    total_dfs = [
        placeholder_df.withColumn("scope", lit(name))
        for name in scopes
        if not scopes[name]
    ]
    return union_all([scoped_df, *total_dfs])


def count_values_by_group_set(df: DataFrame, column: str, group_sql: str) -> DataFrame:
    """Count distinct values (``value_count``) by the exact set of groups they occur in.

    ``group_sql`` is a SQL expression for a row's group. Each set is a sorted array, ``places``,
    bounded by the number of groups (such as feeds or months) no matter how often a value repeats.
    """
    group_sets_df = df.groupBy(quoted(column)).agg(
        expr(f"sort_array(collect_set({group_sql})) AS places")
    )
    return group_sets_df.groupBy("places").agg(record_count().alias("value_count"))


def scoped_unique_counts(df: DataFrame, column: str, scopes: Scopes) -> DataFrame:
    """Return rows whose ``<column>_unique`` sums to the distinct count per scope and group."""
    keys = scope_keys(scopes)

    def build_groups_sql(scope_id: int, group_keys: Sequence[str]) -> str:
        fields = "".join(
            f", if({key in group_keys}, place.{key}, NULL) AS {key}" for key in keys
        )
        groups_sql = f"transform(places, place -> struct({scope_id} AS scope{fields}))"
        return (
            groups_sql
            if len(group_keys) == len(keys)
            else f"array_distinct({groups_sql})"
        )

    all_groups_sql = ", ".join(
        build_groups_sql(scope_id, group_keys)
        for scope_id, group_keys in enumerate(scopes.values())
    )
    return (
        count_values_by_group_set(df, column, f"struct({', '.join(keys)})")
        .selectExpr(f"inline(concat({all_groups_sql}))", "value_count")
        .withColumn("scope", get(lit(list(scopes)), "scope"))
        .withColumnRenamed("value_count", f"{column}_unique")
    )


def profile_scopes(df: DataFrame, spec: ProfileSpec, scopes: Scopes) -> DataFrame:
    """Profile all scopes at once, with exact distinct counts and averages at each level."""
    keys = scope_keys(scopes)
    partial_dfs = [
        with_grand_total(explode_scopes(figures(df, spec, keys), scopes), scopes)
    ]
    partial_dfs += [scoped_unique_counts(df, column, scopes) for column in spec.text]
    return assemble_profiles(partial_dfs, spec, ["scope", *keys])
