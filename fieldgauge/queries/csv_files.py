"""Queries that read, validate and profile the warehouse's CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from fieldgauge.jobs.consolidation import consolidate
from fieldgauge.jobs.csv_load import CsvLoad
from fieldgauge.jobs.summary import summary_by_field, write_report, write_summary
from fieldgauge.operators import csv_layouts, csv_profiles
from fieldgauge.operators.spec import PERSON_PROFILE
from fieldgauge.plans.workspace import new_scratch_path, write_intermediate
from fieldgauge.sources.csv_archive import CsvArchive
from fieldgauge.sources.csv_folder import CsvFolder
from fieldgauge.sources.tables import PERSON_FIELDS, read_table


def _load_csv_archive(spark: SparkSession, sf_dir: str) -> CsvArchive:
    return CsvArchive(read_table(spark, sf_dir, "csv_files"))


def _folder(
    spark: SparkSession, sf_dir: str, keep_directories: bool = False
) -> CsvFolder:
    return _load_csv_archive(spark, sf_dir).unpack(
        new_scratch_path(spark, "csv-input"), keep_directories
    )


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all CSV records as strings, with their file ID and record number within the file."""
    records_df = _folder(spark, sf_dir).records(numbered=True)
    return records_df.select("file_id", "record_no", *PERSON_FIELDS)


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select name, age and salary from every record, resolving columns by each file's header."""
    return csv_layouts.records_by_header(_load_csv_archive(spark, sf_dir))


def header_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit headers and field counts to find files that positional column mapping would misread."""
    return csv_layouts.audit_headers(_load_csv_archive(spark, sf_dir))


def csv_profile_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full summary of a CSV folder and return its metrics as a single row."""
    return write_summary(_folder(spark, sf_dir), new_scratch_path(spark, "summary"))


def csv_profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the three-line report for a CSV folder and return its lines in abbreviated form."""
    return write_report(_folder(spark, sf_dir), new_scratch_path(spark, "report"))


def csv_summary_by_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the summary and report, resolving columns by header, and return one row per field."""
    folder = _folder(spark, sf_dir)
    write_report(folder, new_scratch_path(spark, "report"), by_header=True)
    return summary_by_field(
        write_summary(folder, new_scratch_path(spark, "summary"), by_header=True)
    )


def csv_column_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discover columns from the CSV headers and profile each across all files that contain it."""
    return csv_layouts.discover_columns(_folder(spark, sf_dir))


def csv_consolidation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact each feed's files using a uniform schema and return the verified output profile."""
    profiles_df = consolidate(
        _folder(spark, sf_dir), col("feed_id"), new_scratch_path(spark, "uniform")
    )
    return profiles_df.selectExpr("bigint(feed) AS feed_id", "* EXCEPT (feed)")


def directory_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize every input directory in one query, concatenating names in file order."""
    folder = _folder(spark, sf_dir, keep_directories=True)
    return csv_profiles.directory_summaries(folder, PERSON_PROFILE)


def strict_directory_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each directory in strict mode, returning its summary or first error location."""
    return csv_profiles.strict_directory_summaries(
        _load_csv_archive(spark, sf_dir), PERSON_PROFILE
    )


def csv_load_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the files into a typed table, quarantine invalid records and return a per-file audit."""
    load_job = CsvLoad(spark, new_scratch_path(spark, "csv-load"))
    load_job.run(_folder(spark, sf_dir))
    return load_job.audit().drop("age_sum")


def partial_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each file's mergeable aggregation state to ``saved_states`` and return it flattened.

    Each directory is treated as a separate run.
    """
    archive = _load_csv_archive(spark, sf_dir)
    output_dir = new_scratch_path(spark, "file-states")
    file_metadata_df = archive.files().select(
        "file_id", xxhash64("dir_path").alias("run_id"), "feed_id"
    )
    states_df = file_metadata_df.join(
        csv_profiles.file_states(archive, PERSON_PROFILE), "file_id"
    )
    states_df.withColumnRenamed("file_id", "state_id").write.parquet(
        f"{output_dir}/saved_states.parquet"
    )

    saved_states_df = read_table(spark, output_dir, "saved_states")
    flatten_exprs = (
        f"{field}_state.{state_field} AS {field}_{state_field}"
        for field in PERSON_FIELDS
        for state_field in saved_states_df.schema[f"{field}_state"].dataType.names
    )
    return saved_states_df.selectExpr("state_id AS file_id", *flatten_exprs)


def profile_without_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the list of duplicate files and profile the input before and after deduplication."""
    archive = _load_csv_archive(spark, sf_dir)
    duplicates_df = write_intermediate(
        csv_profiles.find_duplicate_files(archive), "copies"
    )
    return csv_profiles.profile_duplicate_impact(archive, duplicates_df, PERSON_PROFILE)
