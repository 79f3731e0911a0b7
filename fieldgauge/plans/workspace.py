"""Storage of intermediate results in the shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.session import is_local

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fieldgauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (scratch_paths := _scratch_scope.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context.

    Write out anything needed later before exiting: DataFrames that read from them become invalid.
    """
    scratch_paths: list[str] = []
    token = _scratch_scope.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into the checkpoint directory, where it survives executor loss."""
    if _scratch_scope.get() is not None and df.columns:
        return write_intermediate(df)
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_intermediate(df: DataFrame, prefix: str = "intermediate") -> DataFrame:
    """Materialize a DataFrame as Parquet, which suits large tables and allows column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
