"""Shared streaming job logic: checkpointing and idempotent micro-batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldgauge.session import default_settings, is_local, get_small_file_settings
from fieldgauge.sources.store import Segment, Store

# Exact distinct counts keep one state row per value, far more than fits on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_CLUSTER_STATE_PARTITIONS = 200


def aggregate_with_new_flag(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream, flagging groups first seen in the current micro-batch with ``is_new``.

    Unlike ``dropDuplicates``, this partially aggregates each micro-batch before the shuffle,
    so a hot key does not overload one task. In a stream, ``current_timestamp`` is the
    micro-batch timestamp, which is checkpointed with the offsets and so is stable on replay.
    """
    return (
        rows.withColumn("_seen_at", current_timestamp())
        .groupBy(*keys)
        .agg(*aggregates, expr("min(_seen_at) = max(_seen_at) AS is_new"))
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory."""

    def __init__(self, rows: DataFrame, output_dir: str) -> None:
        self._rows = rows
        self._spark = rows.sparkSession
        self._folder = output_dir
        self._store = Store(self._spark, f"{output_dir}/tables")

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the queries, passing keyword arguments to ``DataStreamWriter.trigger``."""
        # Each shuffle partition has its own state store, and the count is fixed once checkpointed.
        num_cores = self._spark.sparkContext.defaultParallelism
        num_partitions = (
            num_cores
            if is_local(self._spark)
            else max(num_cores, _MIN_CLUSTER_STATE_PARTITIONS)
        )
        settings = _STATE_STORE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
        with default_settings(self._spark, settings):
            return [
                (w.trigger(**trigger) if trigger else w).start()
                for w in self._writers()
            ]

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with default_settings(self._spark, get_small_file_settings(self._spark)):
            queries = self.start(availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()

    @abstractmethod
    def _updates(self, rows: DataFrame) -> DataFrame:
        """Build the updates emitted for each micro-batch, usually by aggregating the rows."""

    @abstractmethod
    def _stage(self, updates_df: DataFrame) -> dict[str, Segment]:
        """Stage the table changes for one micro-batch.

        Scan ``updates_df`` only once, because every scan reruns the stateful aggregation.
        """

    def _writers(self) -> list[DataStreamWriter]:
        writer = self._updates(self._rows).writeStream.outputMode("update")
        checkpoint_dir = f"{self._folder}/progress"
        return [
            writer.foreachBatch(self._commit_once).option(
                "checkpointLocation", checkpoint_dir
            )
        ]

    def _commit_once(self, updates_df: DataFrame, micro_batch_id: int) -> None:
        last_committed_id = next(self._store.notes(), {"micro_batch": -1})[
            "micro_batch"
        ]
        if micro_batch_id < last_committed_id:
            raise RuntimeError(
                f"the progress saved in {self._folder} is older than its tables"
            )
        if micro_batch_id == last_committed_id:
            # This micro-batch is already committed, but Spark must rerun it to rebuild its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            self._store.commit(self._stage(updates_df), micro_batch=micro_batch_id)

    def _no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the input schema, for use before the first micro-batch."""
        return self._spark.createDataFrame([], self._rows.schema)
