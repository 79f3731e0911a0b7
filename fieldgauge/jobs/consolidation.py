"""Compact many small CSV files with differing headers into a few large files with one schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    substr,
    substring_index,
    when,
    xxhash64,
)

from fieldgauge.functions.csv_text import format_line
from fieldgauge.functions.identifiers import quoted
from fieldgauge.operators.csv_layouts import bind_by_header
from fieldgauge.operators.profile import profile_table
from fieldgauge.operators.spec import PERSON_PROFILE, ProfileSpec
from fieldgauge.plans.joins import LookupTable, union_all
from fieldgauge.plans.workspace import materialize
from fieldgauge.session import default_settings, get_small_file_settings
from fieldgauge.sources.csv_folder import CsvFolder, unescaped
from fieldgauge.sources.csv_input import CsvInput
from fieldgauge.sources.filesystem import Folder

# Relative tolerance for floating-point differences caused by summation order.
_FLOAT_TOLERANCE = 1e-9


class ProfileChangedError(ValueError):
    """Raised when the output files' profile does not match the source files' profile."""


def consolidate_folder(
    source: CsvFolder,
    output: str,
    target_bytes: int = 2**28,
    spec: ProfileSpec = PERSON_PROFILE,
) -> DataFrame:
    """Run ``consolidate`` with one feed per top-level directory, and root files as feed '.'."""
    root = Folder(source.spark, source.path).qualified()
    feed = substring_index(substr("dir_path", lit(len(root) + 2)), "/", 1)
    return consolidate(
        source, when(feed == "", ".").otherwise(feed), output, target_bytes, spec
    )


def consolidate(
    source: CsvInput,
    feed: Column,
    output: str,
    target_bytes: int = 2**28,
    spec: ProfileSpec = PERSON_PROFILE,
) -> DataFrame:
    """Write each feed's records to ``<output>/feed=<name>``, in files of about ``target_bytes``.

    ``feed`` derives a file's feed name from the columns of ``source.files()``. Fields are mapped
    by each file's header, and the output has exactly ``source.fields``. The output is read back
    and profiled, and ``ProfileChangedError`` is raised if a feed's profile differs from its source.

    Returns each ``feed`` with its ``source_files`` count and the profile of the output files.
    """
    files = source.files().withColumn("feed", feed.cast("string"))
    spark = files.sparkSession
    with default_settings(spark, get_small_file_settings(spark)):
        n_parts = greatest(ceil(F.sum("size") / target_bytes), lit(1)).alias("_parts")
        feeds = materialize(
            files.groupBy("feed").agg(F.count("*").alias("source_files"), n_parts)
        )
        file_feeds = files.join(feeds, "feed").select("file_id", "feed", "_parts")
        records = bind_by_header(source.lines(with_header=True), source.fields)
        records = LookupTable(file_feeds, ["file_id"]).join(records)
        _write_feeds(records, feeds, source.fields, output)

        output_records = CsvFolder(spark, output, source.fields).records()
        actual = profile_table(output_records, spec.text, spec.numeric, ["dir_id"])
        # Unescape twice: Spark escapes the feed in the partition directory name, then in the URI.
        feed_name = substr(
            unescaped(unescaped(substring_index("dir_id", "/", -1))), lit(6)
        )
        actual = materialize(actual.withColumn("feed", feed_name).drop("dir_id"))
        _validate_profiles_match(
            profile_table(records, spec.text, spec.numeric, ["feed"]), actual, spec
        )

    zero_fill_columns = (
        c for c in actual.columns if not c.endswith(("feed", "_min", "_max"))
    )
    fill_exprs = {
        column: coalesce(quoted(column), lit(0)) for column in zero_fill_columns
    }
    return feeds.drop("_parts").join(actual, "feed", "left").withColumns(fill_exprs)


def _write_feeds(
    records: DataFrame, feeds: DataFrame, fields: Sequence[str], output: str
) -> None:
    """Write each part of a feed from a separate partition, with the header sorted first."""
    headers = feeds.select(
        "feed",
        explode(sequence(lit(0), col("_parts") - 1)).alias("part"),
        format_line([lit(field) for field in fields]).alias("line"),
    )
    lines = records.select(
        "feed",
        pmod(xxhash64("file_id", "split_start", "scan_order"), "_parts").alias("part"),
        format_line([col(quoted(field)) for field in fields]).alias("line"),
        lit(True).alias("is_record"),
    )
    extra_parts = feeds.agg(F.sum(col("_parts") - 1)).first()[0] or 0
    n_partitions = extra_parts + feeds.sparkSession.sparkContext.defaultParallelism
    partition_id = pmod(F.hash("feed") + col("part"), lit(n_partitions)).cast("int")
    repartitioned = union_all([headers, lines]).repartitionById(
        n_partitions, partition_id
    )
    sorted_lines = repartitioned.sortWithinPartitions("feed", "is_record").select(
        "feed", "line"
    )
    sorted_lines.write.partitionBy("feed").text(output)


def _validate_profiles_match(
    expected: DataFrame, actual: DataFrame, spec: ProfileSpec
) -> None:
    abs_tol = {}
    for column in spec.numeric:
        min_col, max_col, count = (
            f"old.{quoted(f'{column}_{s}')}" for s in ("min", "max", "count")
        )
        per_value_tol = f"{_FLOAT_TOLERANCE} * greatest(abs({min_col}), abs({max_col}))"
        abs_tol |= {
            f"{column}_sum": f"{per_value_tol} * {count}",
            f"{column}_avg": per_value_tol,
        }

    def build_match_sql(column: str) -> str:
        old = f"old.{quoted(column)}"
        new = f"new.{quoted(column)}"
        return f"({old} <=> {new} OR ifnull(abs({old} - {new}) <= {abs_tol.get(column, 0)}, false))"

    all_match = " AND ".join(
        build_match_sql(c) for c in expected.columns if c != "feed"
    )
    joined = expected.alias("old").join(actual.alias("new"), "feed", "full")
    if changed := joined.filter(f"NOT ({all_match})").select("feed").take(10):
        raise ProfileChangedError(
            f"profiles changed in feeds {sorted(r.feed for r in changed)}"
        )
