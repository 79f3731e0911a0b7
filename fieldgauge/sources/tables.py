"""Table schemas and reader for a warehouse of person records from upstream sources ("feeds")."""

from pyspark.sql import DataFrame, SparkSession

PERSON_FIELDS = ("name", "age", "salary")
NUMERIC_FIELDS = ("age", "salary")

_TEXT_STATE_SCHEMA = (
    "struct<joined: string, uniq: array<string>, has_null: boolean, n: bigint>"
)
_NUMERIC_STATE_SCHEMA = (
    "struct<total: double, lowest: double, highest: double, n: bigint>"
)

# Timestamps are UTC, stored as timestamp_ntz so days and months ignore the session time zone.
SCHEMAS = {
    "person_rows": """batch_id bigint, line_no bigint, feed_id bigint, written_at timestamp_ntz,
        received_at timestamp_ntz, name string, age string, salary string""",
    "csv_files": """file_id bigint, feed_id bigint, dir_path string, file_name string,
        modified_at timestamp_ntz, csv_text string""",
    "persons": "person_id bigint, feed_id bigint, name string, age int, salary double",
    "saved_states": f"""state_id bigint, run_id bigint, feed_id bigint, name_state {_TEXT_STATE_SCHEMA},
        age_state {_NUMERIC_STATE_SCHEMA}, salary_state {_NUMERIC_STATE_SCHEMA}""",
    "batch_log": """entry_id bigint, file_path string, change_kind string, batch_id bigint,
        declared_rows bigint, changed_at timestamp_ntz""",
    "batch_reviews": "batch_id bigint, faulty int",
    "column_labels": "file_id bigint, field_no bigint, field_role string",
    "feeds": "feed_id bigint, parent_feed_id bigint, feed_name string",
    "profile_limits": """limit_id bigint, feed_id bigint, field_name string, statistic string,
        lower_limit double, upper_limit double""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, using the declared schema for warehouse tables."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
