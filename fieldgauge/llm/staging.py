"""Materialize a long job's intermediate results, so executor loss recomputes at most one step."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.plans.workspace import scratch_scope, new_scratch_path
from fieldgauge.session import default_settings

# A step's shuffle files are never read again once its output is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Steps are compute-heavy per byte. Small input splits keep hash tables small and all cores busy.
_SPLIT_BYTES = str(16 * 2**20)
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": _SPLIT_BYTES}


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Spark knows the size of a staged table, so joins broadcast it only if it is actually small.
    """
    return _read_staged(df, new_scratch_path(df.sparkSession, name))


def stage_with_cleanup(
    spark: SparkSession, name: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_df`` and delete any intermediate tables it staged."""
    path = new_scratch_path(spark, name)
    with scratch_scope(spark):
        return _read_staged(build_df(), path)


def _read_staged(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_SPLITS_CONF):
        df.write.option("parquet.block.size", _SPLIT_BYTES).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)
