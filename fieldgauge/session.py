"""Helpers for creating a Spark session and applying temporary settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A session that runs several profiles needs more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for profiling. The library also works with any other session."""
    options = {**_DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any the user has already set."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum file split size in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for directories with many small files.

    By default, Spark lists files with one task per path and scans at most 32 files per task.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
        "spark.sql.files.openCostInBytes": str(256 * 2**10),
    }
