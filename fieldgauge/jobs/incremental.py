"""Update profiles incrementally with each delivery, without rescanning earlier rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.operators.profile import (
    PARTIAL_AGGREGATE_KEYS,
    finish_tally,
    metric_merge_exprs,
    to_partial_aggregates,
)
from fieldgauge.operators.spec import ProfileSpec
from fieldgauge.operators.states import states_to_partial_aggregates
from fieldgauge.plans.joins import LookupTable, join_null_safe, union_all
from fieldgauge.plans.workspace import scratch_scope
from fieldgauge.sources.store import Store


class IncrementalProfiles:
    """Stored partial aggregates per group. Each run appends only its metrics and unseen values."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: ProfileSpec, keys: Sequence[str]
    ):
        self._store = Store(spark, folder)
        self._spec = spec
        self._keys = keys

    def extend(
        self, delivery: str, rows: DataFrame, states: DataFrame | None = None
    ) -> None:
        """Merge new rows and externally saved aggregation states into the store.

        Idempotent: an already merged ``delivery`` is skipped, and states are deduplicated by
        ``state_id`` across deliveries.
        """
        store = self._store
        spec = self._spec
        keys = self._keys
        if any(meta["delivery"] == delivery for meta in store.notes()):
            return
        partials = [to_partial_aggregates(rows, spec, keys)]
        segments = {}
        if states is not None:
            if (seen := store.read("state_ids")) is not None:
                states = states.join(seen, "state_id", "anti")
            partials.append(
                states_to_partial_aggregates(states, spec, keys, identity="state_id")
            )
            segments["state_ids"] = store.stage(states.select("state_id").distinct())
        agg_keys = [*keys, *PARTIAL_AGGREGATE_KEYS]
        updates = union_all(partials).groupBy(*agg_keys).agg(*metric_merge_exprs(spec))
        with scratch_scope(rows.sparkSession):
            if (stored := store.read("tallies")) is not None:
                # Broadcast small deliveries to avoid shuffling the stored values.
                lookup = LookupTable(updates, agg_keys)
                seen = lookup.join(
                    stored.filter("text_field IS NOT NULL").select(agg_keys), "semi"
                )
                updates = join_null_safe(lookup.table, seen, agg_keys, "anti")
            store.commit(
                segments | {"tallies": store.stage(updates)}, delivery=delivery
            )

    def profiles(self) -> DataFrame:
        """Return the profiles of all data merged so far."""
        return finish_tally(self._store.require("tallies"), self._spec, self._keys)
