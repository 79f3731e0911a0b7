"""Partitioning and salting helpers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id

NUM_SALT_BUCKETS = 256


def partition_salt(num_buckets: int = NUM_SALT_BUCKETS) -> Column:
    """Return a salt that distributes one key's partial results across several reducers.

    All rows in a partition share a salt, so grouping by it preserves map-side aggregation, and
    a retried task assigns the same salt as the failed attempt.
    """
    return pmod(spark_partition_id(), lit(num_buckets))


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by unique keys if it has fewer partitions than there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *keys)
    )


def estimate_num_partitions(df: DataFrame, rows_per_task: float) -> int:
    """Count the rows and return the partitions needed for ``rows_per_task``, at least one per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / rows_per_task))
