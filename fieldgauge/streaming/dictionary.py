"""Streaming job that maintains an exact table of a column's distinct values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from fieldgauge.functions.aggregates import record_count
from fieldgauge.sources.store import Segment
from fieldgauge.streaming.job import StreamJob


class DictionaryStream(StreamJob):
    """Tracks ``row_count``, ``first_day`` and ``last_day`` for each non-null value.

    Each micro-batch writes only the entries it upserts.
    """

    def __init__(self, rows: DataFrame, output_dir: str, column: str, day: str) -> None:
        super().__init__(rows, output_dir)
        self._column = column
        self._day = day

    def entries(self) -> DataFrame:
        """Return the stored dictionary, or an empty DataFrame before the first commit."""
        stored_df = self._store.read("dictionary")
        return self._updates(self._no_rows()) if stored_df is None else stored_df

    def _updates(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(isnotnull(self._column))
            .groupBy(self._column)
            .agg(
                record_count().alias("row_count"),
                F.min(self._day).alias("first_day"),
                F.max(self._day).alias("last_day"),
            )
        )

    def _stage(self, updates_df: DataFrame) -> dict[str, Segment]:
        return {
            "dictionary": self._store.stage_upsert(
                "dictionary", updates_df, [self._column]
            )
        }
