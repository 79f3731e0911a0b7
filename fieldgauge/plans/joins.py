"""Joins on grouping keys, which may be null or heavily skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from fieldgauge.plans.partitioning import NUM_SALT_BUCKETS
from fieldgauge.plans.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.fieldgauge.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_MAX_HOT_KEYS = 1000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match, as in ``groupBy``."""
    if not keys:
        raise ValueError("a join needs at least one key")
    right_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    conditions = [equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


class LookupTable:
    """A lookup table with few rows per key, for joining to a very large DataFrame.

    The table is materialized and its size measured first. If it is within the broadcast limit,
    the large side is not shuffled. Otherwise a shuffle join is used, with hot keys salted.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.table = materialize(df)
        self._keys = list(keys)
        size_sql = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        self._bytes = self.table.selectExpr(size_sql).first()[0]

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self._bytes == 0

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Apply ``join_null_safe`` with ``df`` on the left and the lookup table on the right."""
        if self._bytes <= broadcast_limit(df.sparkSession):
            return join_null_safe(df, broadcast(self.table), self._keys, how)
        return self._salted_join(df, how)

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are in the lookup table.

        A range filter on the first key is pushed down to the scan to skip files outside the range.
        """
        key = col(self._keys[0])
        min_key, max_key = self.table.agg(F.min(key), F.max(key)).first()
        return self.join(
            df.filter(key.between(min_key, max_key) | key.isNull()), "semi"
        )

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        """Shuffle join with hot keys salted, so no unsalted key has more than 0.1% of the rows."""
        keys = self._keys
        top_keys_df = (
            df.groupBy(*keys).count().orderBy(desc("count")).limit(_MAX_HOT_KEYS)
        )
        hot_keys_df = broadcast(
            materialize(
                top_keys_df.select(*keys, lit(NUM_SALT_BUCKETS).alias("_lanes"))
            )
        )
        num_buckets = coalesce("_lanes", lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            return (
                join_null_safe(side_df, hot_keys_df, keys, "left")
                .withColumn("_salt", salt)
                .drop("_lanes")
            )

        salted_df = add_salt(df, pmod(spark_partition_id(), num_buckets))
        replicated_df = add_salt(self.table, explode(sequence(lit(0), num_buckets - 1)))
        return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop(
            "_salt"
        )
