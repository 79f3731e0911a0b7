"""Resumable backfill of daily profiles over historical data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit, to_date

from fieldgauge.operators.profile import finish_tally, tally
from fieldgauge.operators.spec import ProfileSpec
from fieldgauge.sources.store import Store


class DailyBackfill:
    """Compute and store partial aggregates for each ``day`` of a timestamp column.

    A single commit marks a day as complete and publishes its partial aggregates, so no day can
    be partially counted or double-counted.
    """

    def __init__(
        self, rows: DataFrame, folder: str, spec: ProfileSpec, timestamp: str
    ) -> None:
        self._rows = rows.withColumn("day", to_date(timestamp))
        self._store = Store(rows.sparkSession, folder)
        self._spec = spec
        self._timestamp = timestamp

    def finished_days(self) -> set[date]:
        """Return the days whose partial aggregates are committed."""
        return {
            date.fromisoformat(day)
            for meta in self._store.notes()
            for day in meta["days"]
        }

    def outstanding_days(self) -> list[date]:
        """Return the unprocessed days that have rows, in ascending order."""
        days = self._rows.select("day").dropna().distinct().collect()
        return sorted({row.day for row in days} - self.finished_days())

    def run(self, days_per_commit: int = 92) -> None:
        """Profile all outstanding days.

        Each scan covers ``days_per_commit`` days, which also bounds the work lost on interruption.
        """
        days = self.outstanding_days()
        for start in range(0, len(days), days_per_commit):
            self.profile_days(days[start : start + days_per_commit])

    def profile_days(self, days: list[date]) -> None:
        """Profile the given days in one scan and one commit, skipping completed days."""
        days = sorted(set(days) - self.finished_days())
        if not days:
            return
        # A range predicate on the source column lets the scan prune files and row groups.
        ts_col = col(self._timestamp)
        in_range = (ts_col >= lit(days[0])) & (ts_col < date_add(lit(days[-1]), 1))
        rows = self._rows.filter(in_range & col("day").isin(days))
        segment = self._store.stage(tally(rows, self._spec, ["day"]))
        self._store.commit({"tallies": segment}, days=[day.isoformat() for day in days])

    def tallies(self) -> DataFrame:
        """Return the mergeable partial aggregates for the completed days."""
        stored = self._store.read("tallies")
        return (
            tally(self._rows.filter("false"), self._spec, ["day"])
            if stored is None
            else stored
        )

    def profiles(self) -> DataFrame:
        """Return the profile of each completed day."""
        return finish_tally(self.tallies(), self._spec, ["day"])
