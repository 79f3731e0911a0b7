"""CSV profiling by file, by directory, and with duplicate files excluded."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from fieldgauge.functions.aggregates import record_count
from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.summaries import format_string_summary
from fieldgauge.operators.concatenation import concatenate_segments
from fieldgauge.operators.fields import cast_to_doubles
from fieldgauge.operators.profile import (
    assemble_profiles,
    add_unique_count_flags,
    figures,
    metric_merge_exprs,
    tally,
)
from fieldgauge.operators.report import (
    build_line_templates,
    build_line_chunks,
    with_numeric_summaries,
)
from fieldgauge.operators.rollups import explode_scopes, with_grand_total
from fieldgauge.operators.spec import ProfileSpec
from fieldgauge.operators.states import combine_states, merge_states, build_scan_states
from fieldgauge.plans.joins import LookupTable, union_all
from fieldgauge.plans.ordering import add_running_totals
from fieldgauge.plans.workspace import materialize
from fieldgauge.sources.csv_archive import CsvArchive
from fieldgauge.sources.csv_input import FILE_ORDER, CsvInput, read_once


def file_states(source: CsvInput, spec: ProfileSpec) -> DataFrame:
    """Return one mergeable state per ``file_id``; files with no records get an empty state."""
    block_states = build_scan_states(source.records(), spec, ["file_id"], FILE_ORDER)
    file_ids = source.files().select("file_id")
    return combine_states(
        union_all([block_states, file_ids]), spec, ["file_id"], ["block"]
    )


def _directory_profiles(
    source: CsvInput, spec: ProfileSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the per-block states and the merged per-directory profiles from a single scan."""
    directories = source.files().select("dir_id", "dir_path").distinct()
    block_states = read_once(
        build_scan_states(source.records(), spec, ["dir_id"], FILE_ORDER)
    )
    profiles = merge_states(union_all([block_states, directories]), spec, ["dir_id"])
    return block_states, with_numeric_summaries(
        profiles.join(directories, "dir_id"), spec
    )


def directory_reports(source: CsvInput, spec: ProfileSpec) -> DataFrame:
    """Build a labelled report per ``dir_path``, using ``build_line_chunks`` to support any size."""
    block_states, summaries = _directory_profiles(source, spec)
    summaries = materialize(summaries)
    positions = block_states.select("dir_id", "block")
    positions = add_running_totals(positions, ["dir_id"], ["block"], {"n": lit(1)})
    positions = LookupTable(summaries.select("dir_id", "dir_path"), ["dir_id"]).join(
        positions
    )
    numbered_blocks = block_states.join(
        positions.withColumnRenamed("n_so_far", "piece_no"), ["dir_id", "block"]
    )
    segments = {
        c: numbered_blocks.select("*", f"{quoted(f'{c}_state')}.joined")
        for c in spec.text
    }
    return build_line_chunks(
        build_line_templates(summaries, spec), segments, ["dir_path"]
    )


def directory_summaries(source: CsvInput, spec: ProfileSpec) -> DataFrame:
    """Return each ``dir_path`` with a ``<column>_agg`` summary per column and its ``record_count``.

    Text is concatenated in file order, so the summary is deterministic. It must fit in a single
    string value; ``directory_reports`` has no such limit.
    """
    block_states, summaries = _directory_profiles(source, spec)
    for column in spec.text:
        segments = block_states.selectExpr(
            "dir_id", "block", f"{quoted(f'{column}_state')}.joined"
        )
        text_profile = expr(
            f"""struct(coalesce(concatenated, '') AS concatenated,
                {quoted(f"{column}_unique")} AS unique_count, row_count AS total_count)"""
        )
        summaries = (
            summaries.join(
                concatenate_segments(segments, "joined", ["dir_id"], ["block"]),
                "dir_id",
                "left",
            )
            .withColumn(f"{column}_agg", format_string_summary(text_profile))
            .drop("concatenated")
        )
    summary_cols = (quoted(f"{column}_agg") for column in (*spec.text, *spec.numeric))
    return summaries.selectExpr("dir_path", *summary_cols, "row_count AS record_count")


def strict_directory_summaries(source: CsvInput, spec: ProfileSpec) -> DataFrame:
    """Numeric summaries of the directories in which no number is missing or malformed.

    Any other directory has the ``status`` 'failed', no summaries, and the place of its first
    bad record. One directory's failure does not affect another.
    """
    bad_record_sql = (
        " OR ".join(f"{quoted(column)} IS NULL" for column in spec.numeric) or "false"
    )
    validation_spec = replace(spec, text=(), counters={"bad_records": bad_record_sql})
    # Only the first bad record in each split needs a row number, which avoids shuffling records.
    position_in_split = expr(
        f"min(scan_order) FILTER (WHERE {bad_record_sql}) - min(scan_order) + 1 AS bad_no"
    )
    split_offset_sql = (
        "sum(row_count) OVER (PARTITION BY file_id ORDER BY split_start) - row_count"
    )
    records = cast_to_doubles(source.records(), spec.numeric)
    split_metrics = figures(
        records,
        validation_spec,
        ["dir_id", "file_id", "split_start"],
        position_in_split,
    )
    split_metrics = split_metrics.withColumn(
        "bad_no", expr(f"bad_no + {split_offset_sql}")
    )

    first_bad = expr(
        "min(struct(file_id, bad_no)) FILTER (WHERE bad_records > 0) AS first_bad"
    )
    profiles = (
        union_all([split_metrics, source.files().select("dir_id", "dir_path")])
        .groupBy("dir_id")
        .agg(
            F.max("dir_path").alias("dir_path"),
            first_bad,
            *metric_merge_exprs(validation_spec),
        )
        .selectExpr("dir_path", "first_bad", *validation_spec.results())
    )
    is_valid = col("bad_records") == 0
    summary_cols = [f"{column}_agg" for column in spec.numeric]
    return with_numeric_summaries(profiles, spec).select(
        "dir_path",
        when(is_valid, "ok").otherwise("failed").alias("status"),
        expr("row_count AS record_count"),
        "bad_records",
        expr("first_bad.file_id AS first_bad_file_id"),
        expr("first_bad.bad_no AS first_bad_record_no"),
        *(when(is_valid, col(quoted(name))).alias(name) for name in summary_cols),
    )


def find_duplicate_files(archive: CsvArchive) -> DataFrame:
    """Map each duplicate ``file_id`` to its ``original_id``, the lowest id with identical content.

    Files are compared by their SHA-256 digests, so no text is shuffled.
    """
    digests = materialize(
        archive.table.selectExpr("file_id", "sha2(csv_text, 256) AS digest")
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("file_id").alias("original_id"), record_count().alias("files"))
        .filter("files > 1")
    )
    with_original = LookupTable(duplicate_digests, ["digest"]).join(digests)
    return with_original.filter("file_id != original_id").select(
        "file_id", "original_id"
    )


def profile_duplicate_impact(
    archive: CsvArchive, duplicates: DataFrame, spec: ProfileSpec
) -> DataFrame:
    """Return the ``file_count`` and profile for each ``scope``: 'all_files' and 'originals'.

    Only originals are parsed. For 'all_files', their records are weighted to include duplicates.
    """
    scopes = {"all_files": (), "originals": ()}
    weight_deltas = duplicates.selectExpr(
        "stack(2, file_id, -1, original_id, 1) AS (file_id, change)"
    )
    weights = weight_deltas.groupBy("file_id").agg(expr("1 + sum(change) AS times"))
    originals = (
        archive.table.join(weights, "file_id", "left")
        .fillna(1, "times")
        .filter("times > 0")
    )

    weighted_spec = replace(spec, weight="if(scope = 'originals', 1, times)")
    records = CsvArchive(originals, archive.fields, carry=["times"]).records()
    partial_metrics = tally(
        explode_scopes(records, scopes), weighted_spec, ["scope"], one_scan=True
    )
    file_counts = explode_scopes(originals, scopes).selectExpr(
        "scope", f"{weighted_spec.weight} AS file_count"
    )
    partial_profiles = [
        add_unique_count_flags(partial_metrics, spec),
        with_grand_total(file_counts, scopes),
    ]
    return assemble_profiles(partial_profiles, spec.carrying("file_count"), ["scope"])
