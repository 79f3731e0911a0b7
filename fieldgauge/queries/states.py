"""Queries that merge, format and maintain stored partial profile states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldgauge.functions import summaries
from fieldgauge.jobs.backfill import DailyBackfill
from fieldgauge.jobs.incremental import IncrementalProfiles
from fieldgauge.jobs.live_files import BatchAggregateStore, FileProfileStore
from fieldgauge.operators import states
from fieldgauge.operators.fields import unpivot_fields
from fieldgauge.operators.spec import PERSON_PROFILE
from fieldgauge.plans.workspace import new_scratch_path
from fieldgauge.queries.scopes import FEED_ROLLUP
from fieldgauge.sources.tables import NUMERIC_FIELDS, read_table
from fieldgauge.streaming.replay import instalments


def merge_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge saved states into a final profile per run, including the concatenated names."""
    states_df = read_table(spark, sf_dir, "saved_states")
    names_df = states.concat_state_texts(
        states_df, "name", ["run_id"], identity="state_id"
    )
    profiles_df = states.merge_states(
        states_df, PERSON_PROFILE, ["run_id"], identity="state_id"
    )
    return names_df.join(profiles_df, "run_id")


def tree_merge_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tree-merge all saved states into per-feed profiles and an overall profile."""
    states_df = read_table(spark, sf_dir, "saved_states")
    return states.tree_merge_states(
        states_df, PERSON_PROFILE, FEED_ROLLUP, identity="state_id"
    )


def format_numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each saved age and salary state as a one-line summary."""
    finalized_df = read_table(spark, sf_dir, "saved_states").withColumns(
        {field: states.finalize_numeric_state(field) for field in NUMERIC_FIELDS}
    )
    summary = summaries.format_numeric_summary(col("value")).alias("summary")
    unpivoted_df = unpivot_fields(finalized_df, NUMERIC_FIELDS, ["state_id"])
    return unpivoted_df.select("state_id", "field_name", summary).distinct()


def format_string_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each saved name state as a one-line summary."""
    summary = summaries.format_string_summary(states.finalize_text_state("name")).alias(
        "summary"
    )
    return (
        read_table(spark, sf_dir, "saved_states").select("state_id", summary).distinct()
    )


def incremental_feed_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each feed's saved states with its new rows and store the result for later runs."""
    job = IncrementalProfiles(
        spark, new_scratch_path(spark, "incremental"), PERSON_PROFILE, ["feed_id"]
    )
    rows_df, states_df = (
        read_table(spark, sf_dir, name) for name in ("person_rows", "saved_states")
    )
    job.extend(sf_dir, rows_df, states_df)
    return job.profiles()


def profile_backfill_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each arrival date using a backfill that is interrupted halfway and resumed."""
    rows_df = read_table(spark, sf_dir, "person_rows")
    output_dir = new_scratch_path(spark, "backfill")
    interrupted_job = DailyBackfill(rows_df, output_dir, PERSON_PROFILE, "received_at")
    pending_days = interrupted_job.outstanding_days()
    interrupted_job.profile_days(pending_days[: len(pending_days) // 2])

    resumed_job = DailyBackfill(rows_df, output_dir, PERSON_PROFILE, "received_at")
    resumed_job.run()
    return resumed_job.profiles()


def profile_store_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the change log in batches and return the stored profile of each live file."""
    store = FileProfileStore(
        spark, new_scratch_path(spark, "file-profiles"), PERSON_PROFILE
    )
    rows_df = read_table(spark, sf_dir, "person_rows")
    for changes_df in instalments(read_table(spark, sf_dir, "batch_log"), "entry_id"):
        store.apply(changes_df, rows_df)
    return store.profiles()


def current_feed_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feed's profile from the stored batch aggregates of its live files."""
    store = BatchAggregateStore(
        spark, new_scratch_path(spark, "batch-tallies"), PERSON_PROFILE, ["feed_id"]
    )
    store.add(sf_dir, read_table(spark, sf_dir, "person_rows"))
    return store.live_profiles(read_table(spark, sf_dir, "batch_log"))
