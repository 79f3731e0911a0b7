"""Distribute the pairwise comparisons within a large group across tasks.

Each member has a ``weight`` and a ``component``; members of the same component need no comparison.
A group is partitioned into blocks, with separate blocks for members inside and outside its largest
component. A tile is a pair of blocks, at least one of which is outside. For a group dominated by
one component, such as a heavily duplicated document, the tile count therefore grows only linearly
with group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fieldgauge.llm.salting import SaltedGroupTable, member_count


def block_layout(
    members: DataFrame, group_cols: Sequence[str], block_weight: int
) -> SaltedGroupTable:
    """Compute each group's ``largest`` component and block counts ``inside`` and ``outside`` it."""
    weight = F.sum("weight").alias("weight")
    components = members.groupBy(*group_cols, "component").agg(weight, member_count())
    layout = components.groupBy(*group_cols).agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.max("weight") / block_weight).alias("inside"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outside"),
        F.sum("members").alias("members"),
    )
    return SaltedGroupTable(layout, group_cols, "layout")


def into_tiles(members: DataFrame, layout: SaltedGroupTable, key: str) -> DataFrame:
    """Assign each member a ``block`` and emit a row per ``tile`` (``low``, ``high``) containing it.

    A group missing from ``layout`` gets a single block and a single tile.
    """
    with_layout = layout.join(members, spread_by=key, how="left").fillna(
        {"inside": 0, "outside": 1}
    )
    n_inside = col("inside")
    n_outside = col("outside")
    is_inside = col("component") == col("largest")
    key_hash = xxhash64(key)
    block = when(is_inside, n_outside + pmod(key_hash, n_inside)).otherwise(
        pmod(key_hash, n_outside)
    )
    partner_blocks = sequence(
        lit(0), when(is_inside, n_outside).otherwise(n_outside + n_inside) - 1
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    return (
        with_layout.filter(n_outside > 0)
        .select(
            *members.columns,
            block.alias("block"),
            explode(partner_blocks).alias("partner")
        )
        .withColumn("tile", struct(low.alias("low"), high.alias("high")))
        .drop("partner")
    )
