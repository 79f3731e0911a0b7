"""Profile rollups over a hierarchy of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgauge.functions.aggregates import record_count
from fieldgauge.operators.profile import assemble_profiles, figures
from fieldgauge.operators.rollups import count_values_by_group_set
from fieldgauge.operators.spec import ProfileSpec
from fieldgauge.plans.joins import LookupTable
from fieldgauge.plans.workspace import materialize


def build_ancestor_closure(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return the transitive closure as (``node``, ``ancestor``) pairs, including self-pairs.

    Traversal stops at a null or unknown parent, and nodes in a cycle are each other's ancestors.
    Each iteration doubles the distance covered, so a depth of d takes about log2(d) iterations.
    """
    self_pairs = nodes.selectExpr(
        f"{key} AS node", f"{key} AS ancestor", "0L AS distance"
    )
    parent_pairs = nodes.selectExpr(
        f"{key} AS node", f"{parent_key} AS ancestor", "1L AS distance"
    )
    closure = self_pairs.unionByName(parent_pairs.join(self_pairs, "ancestor", "semi"))
    max_distance = 1
    while True:
        frontier = closure.filter(f"distance = {max_distance}").selectExpr(
            "node", "ancestor AS via"
        )
        extensions = closure.selectExpr(
            "node AS via", "ancestor", f"distance + {max_distance} AS distance"
        )
        closure = materialize(
            closure.unionByName(frontier.join(extensions, "via").drop("via"))
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
        if closure.filter(f"distance = {max_distance}").isEmpty():
            return closure.drop("distance")


def profile_subtrees(
    df: DataFrame, nodes: DataFrame, spec: ProfileSpec, key: str, parent_key: str
) -> DataFrame:
    """Return each node's ``subtree_size`` and the profile of its own and its descendants' rows."""
    ancestors = LookupTable(
        build_ancestor_closure(nodes, key, parent_key).toDF(key, "ancestor"), [key]
    )
    partial_profiles = [
        ancestors.table.groupBy("ancestor").agg(record_count().alias("subtree_size")),
        ancestors.join(figures(df, spec, [key])).drop(key),
    ]
    for column in spec.text:
        set_members = count_values_by_group_set(df, column, key).selectExpr(
            "unhex(sha2(to_json(places), 256)) AS set_id",
            f"explode(places) AS {key}",
            "value_count",
        )
        distinct_subtree_sets = ancestors.join(set_members).drop(key).distinct()
        partial_profiles.append(
            distinct_subtree_sets.withColumnRenamed("value_count", f"{column}_unique")
        )
    profiles = assemble_profiles(
        partial_profiles, spec.carrying("subtree_size"), ["ancestor"]
    )
    return profiles.withColumnRenamed("ancestor", key)
