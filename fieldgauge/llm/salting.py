"""Salted joins of per-group aggregates back to their rows, for arbitrarily skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from fieldgauge.llm.staging import stage

ROWS_PER_SALT_SETTING = "spark.fieldgauge.laneRows"
_DEFAULT_ROWS_PER_SALT = 250_000
# Each hot key is broadcast as two longs, so this caps the broadcast at 16 MB.
_MAX_CROWDED_KEYS = 2**20


def member_count() -> Column:
    """Return the per-key row count aggregate that ``SaltedGroupTable`` requires."""
    return count("*").alias("members")


class SaltedGroupTable:
    """A staged table with one row per key that salts hot keys when joined.

    The input's ``members`` column is the number of rows that will join to each key. A key is hot
    if that exceeds the rows-per-salt limit. Its rows are then spread over enough salt values to
    meet the limit, and its group row is replicated for each salt.

    The limit is the larger of ``ROWS_PER_SALT_SETTING`` and about a millionth of all rows. This
    bounds the number of hot keys, so the full list can always be broadcast. The counts affect only
    the salting, never the join result.
    """

    def __init__(self, groups: DataFrame, keys: Sequence[str], stage_name: str) -> None:
        staged = stage(groups, stage_name)
        self.table = staged.drop("members")
        self._keys = list(keys)
        self._crowds = self._copies = None
        total_rows, max_group_rows = staged.agg(
            F.sum("members"), F.max("members")
        ).first()
        configured_rows = int(
            groups.sparkSession.conf.get(
                ROWS_PER_SALT_SETTING, str(_DEFAULT_ROWS_PER_SALT)
            )
        )
        rows_per_salt = max(
            configured_rows, math.ceil((total_rows or 0) / _MAX_CROWDED_KEYS)
        )
        if (max_group_rows or 0) <= rows_per_salt:
            return

        hot_keys = staged.filter(col("members") > rows_per_salt).groupBy(self._crowd())
        n_salts = ceil(F.max("members") / rows_per_salt).alias("_lanes")
        self._crowds = broadcast(stage(hot_keys.agg(n_salts), "crowded-keys"))
        replicas = self._with_lanes(self.table).filter("_lanes > 1")
        replicas = replicas.withColumn(
            "_lane", expr("explode(sequence(1, _lanes - 1))")
        )
        base_rows = self.table.withColumn("_lane", lit(0).cast("long"))
        self._copies = base_rows.unionByName(
            stage(replicas.drop("_lanes"), "further-lanes")
        )

    def join(
        self, rows: DataFrame, spread_by: str | Column, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` (the left side) to this table with an inner, left, semi or anti join.

        Null keys never match. The salt is a hash of ``spread_by``, so it is deterministic across
        task retries. If ids may be null or duplicated, pass a struct of the id and row content.
        """
        if self._crowds is None:
            return rows.join(self.table, self._keys, how)
        salt = coalesce(pmod(xxhash64(spread_by), "_lanes"), lit(0))
        salted = self._with_lanes(rows).withColumn("_lane", salt).drop("_lanes")
        return salted.join(self._copies, [*self._keys, "_lane"], how).drop("_lane")

    def _with_lanes(self, rows: DataFrame) -> DataFrame:
        """Add each hot key's salt count as ``_lanes``.

        Both join sides look it up by key hash, so they agree even when hashes collide.
        """
        return (
            rows.select("*", self._crowd())
            .join(self._crowds, "_crowd", "left")
            .drop("_crowd")
        )

    def _crowd(self) -> Column:
        return xxhash64(*self._keys).alias("_crowd")
