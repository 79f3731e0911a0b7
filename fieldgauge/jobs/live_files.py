"""Maintain profiles from a change log as files are added, overwritten and deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from fieldgauge.operators.deliveries import (
    ENTRY_ORDER,
    get_latest_file_entries,
    get_put_batch_ids,
)
from fieldgauge.operators.profile import (
    finish_tally,
    merge_tallies,
    metric_merge_exprs,
    tally,
)
from fieldgauge.operators.spec import ProfileSpec
from fieldgauge.plans.joins import LookupTable, union_all
from fieldgauge.sources.store import Store


class FileProfileStore:
    """A stored table with the profile of each live file, keyed by ``file_path``.

    Each row holds a path's latest log entry, its profile and a reference to its partial aggregates.
    Deleted paths keep a tombstone row, so that a late-arriving older put cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: ProfileSpec) -> None:
        self._store = Store(spark, folder)
        self._spec = spec

    def apply(self, entries: DataFrame, rows: DataFrame) -> None:
        """Apply log entries atomically, ignoring duplicate and superseded entries.

        Only batches referenced by new put entries are profiled.
        """
        store, spec = self._store, self._spec
        changes = get_latest_file_entries(entries)
        existing = store.read("files")
        if existing is not None:
            applied = existing.select(
                "file_path", struct(*ENTRY_ORDER).alias("decided")
            )
            is_newer = col("decided").isNull() | (struct(*ENTRY_ORDER) > col("decided"))
            changes = (
                changes.join(applied, "file_path", "left")
                .filter(is_newer)
                .drop("decided")
            )
        put_batch_id = expr("if(change_kind = 'put', batch_id, NULL)")
        updates = LookupTable(
            changes.withColumn("batch_id", put_batch_id), ["batch_id"]
        )
        if updates.is_empty() and existing is not None:
            return

        version = lit(store.version())
        partials = tally(updates.select_from(rows), spec, ["batch_id"], one_scan=True)
        partials_segment = store.stage(partials.withColumn("edition", version))
        profiles = finish_tally(store.rows(partials_segment), spec, ["batch_id"])
        # Deleted paths have a null batch_id. Exclude them from the join to avoid null-key skew.
        profiled = updates.table.filter("batch_id IS NOT NULL").join(
            profiles, "batch_id", "left"
        )
        changed_files = (
            union_all([profiled, updates.table.filter("batch_id IS NULL")])
            .selectExpr(*updates.table.columns, *spec.results())
            .withColumn("edition", version)
        )
        staged_files = store.stage_upsert("files", changed_files, ["file_path"])
        store.commit({"tallies": partials_segment, "files": staged_files})

    def profiles(self) -> DataFrame:
        """Return the ``file_path``, ``batch_id`` and profile of each live file."""
        return self._live_files().drop(*ENTRY_ORDER, "change_kind", "edition")

    def tallies(self) -> DataFrame:
        """Return the mergeable partial aggregates of the live files, by ``file_path``."""
        join_keys = ["batch_id", "edition"]
        files = LookupTable(
            self._live_files().select("file_path", *join_keys), join_keys
        )
        return files.join(self._store.require("tallies")).drop("edition")

    def _live_files(self) -> DataFrame:
        return self._store.require("files").filter("change_kind = 'put'")


class BatchAggregateStore:
    """Stored per-batch partial aggregates, used to refresh the profiles of the live batches.

    Min, max and distinct values cannot be subtracted from a merged profile, so a batch is
    retracted by re-merging the partial aggregates of the remaining batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: ProfileSpec, keys: Sequence[str]
    ):
        self._store = Store(spark, folder)
        self._spec = spec
        self._keys = keys

    def add(self, delivery: str, rows: DataFrame) -> None:
        """Add rows to their batches' partial aggregates. A batch may span multiple deliveries.

        An already added ``delivery`` is skipped, so reruns are idempotent.
        """
        if any(meta.get("delivery") == delivery for meta in self._store.notes()):
            return
        partials = tally(rows, self._spec, ["batch_id", *self._keys])
        self._store.commit({"tallies": self._store.stage(partials)}, delivery=delivery)

    def live_profiles(self, change_log: DataFrame) -> DataFrame:
        """Return each group's ``live_batches`` count and profile, using only stored aggregates."""
        live_ids = LookupTable(
            get_put_batch_ids(get_latest_file_entries(change_log)), ["batch_id"]
        )
        partials = live_ids.join(self._store.require("tallies"), "semi")
        by_batch = partials.filter("text_field IS NULL").groupBy(
            "batch_id", *self._keys
        )
        batches = by_batch.agg(
            *metric_merge_exprs(self._spec), lit(1).alias("live_batches")
        )
        with_batch_counts = union_all(
            [batches, partials.filter("text_field IS NOT NULL")]
        )
        spec = self._spec.carrying("live_batches")
        return finish_tally(
            merge_tallies(with_batch_counts, spec, self._keys), spec, self._keys
        )
