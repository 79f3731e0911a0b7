"""Load CSV files into a typed table, quarantining malformed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from fieldgauge.functions.aggregates import numeric_sum
from fieldgauge.functions.identifiers import quoted
from fieldgauge.operators.csv_layouts import validate_records
from fieldgauge.plans.joins import LookupTable, union_all
from fieldgauge.session import default_settings, get_small_file_settings
from fieldgauge.sources.csv_input import CsvInput
from fieldgauge.sources.store import Store
from fieldgauge.sources.tables import NUMERIC_FIELDS

# Composite key that identifies a single load of a file.
_LOAD_KEYS = ("file_id", "load_no")


class CsvLoad:
    """CSV loader that commits a typed table, quarantine table and file manifest atomically."""

    def __init__(
        self, spark: SparkSession, folder: str, numeric: Sequence[str] = NUMERIC_FIELDS
    ):
        self._spark = spark
        self._store = Store(spark, folder)
        self._numeric = numeric

    def run(self, source: CsvInput) -> None:
        """Load new and modified files, replacing any rows previously loaded from them."""
        with default_settings(self._spark, get_small_file_settings(self._spark)):
            self._load_new_files(source)

    def _load_new_files(self, source: CsvInput) -> None:
        store = self._store
        files = source.files().select("file_id", "stamp")
        existing = store.read("files")
        if existing is not None:
            files = files.join(existing, ["file_id", "stamp"], "anti")
        pending = LookupTable(
            files.withColumn("load_no", lit(store.version())), ["file_id"]
        )
        if pending.is_empty() and existing is not None:
            return

        records = validate_records(
            pending.select_from(source.lines()), source.fields, self._numeric
        )
        segments = store.stage_apart(
            records.withColumn("load_no", lit(store.version())),
            expr("if(reason IS NULL, 'typed', 'quarantine')"),
            {
                "typed": [*_LOAD_KEYS, *source.fields],
                "quarantine": [*_LOAD_KEYS, "raw_line", "reason"],
            },
        )
        segments["files"] = store.stage_upsert("files", pending.table, ["file_id"])
        if (
            existing is not None
            and not (superseded := pending.join(existing, "semi")).isEmpty()
        ):
            segments["replaced"] = store.stage(superseded.select(*_LOAD_KEYS))
        store.commit(segments)

    def _current(self, table: str) -> DataFrame:
        rows = self._store.require(table)
        replaced = self._store.read("replaced")
        if replaced is not None:
            rows = LookupTable(replaced, _LOAD_KEYS).join(rows, "anti")
        return rows.drop("load_no")

    def typed(self) -> DataFrame:
        """Return the loaded records: ``file_id`` and the fields, with numeric fields as doubles."""
        return self._current("typed")

    def quarantine(self) -> DataFrame:
        """Return the rejected records: ``file_id``, ``raw_line`` and ``reason``."""
        return self._current("quarantine")

    def audit(self) -> DataFrame:
        """Return per-file record counts by outcome and sums of the loaded numeric columns."""
        outcomes = [
            "loaded",
            "wrong_width",
            *(f"bad_{column}" for column in self._numeric),
        ]
        loaded = self.typed().withColumn("reason", lit("loaded"))
        return (
            union_all(
                [
                    self._store.require("files").select("file_id"),
                    loaded,
                    self.quarantine(),
                ]
            )
            .groupBy("file_id")
            .agg(
                count("reason").alias("record_count"),
                *(
                    count_if(col("reason") == outcome).alias(outcome)
                    for outcome in outcomes
                ),
                *(
                    numeric_sum(quoted(column)).alias(f"{column}_sum")
                    for column in self._numeric
                ),
            )
        )
