"""Data quality checks for assessing the reliability of a profile."""

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.operators import deliveries, keys, values
from fieldgauge.plans.joins import union_all
from fieldgauge.sources.tables import NUMERIC_FIELDS, PERSON_FIELDS, read_table

KEY_CANDIDATES = (
    ("name",),
    ("age",),
    ("salary",),
    ("name", "age"),
    ("name", "salary"),
    ("age", "salary"),
    ("name", "age", "salary"),
    ("batch_id", "line_no"),
)
# Functional dependencies: a batch determines its feed and date, and a line determines its values.
EXPECTED_DEPENDENCIES = (
    (("batch_id",), ("feed_id", "written_at")),
    (("batch_id", "line_no"), PERSON_FIELDS),
)
LINKED_TABLES = ("person_rows", "persons", "batch_log", "batch_reviews", "feeds")


def profile_limit_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each feed's age and salary statistics against the thresholds in ``profile_limits``."""
    table_names = ("person_rows", "profile_limits", "feeds")
    rows_df, limits_df, feeds_df = (
        read_table(spark, sf_dir, name) for name in table_names
    )
    return deliveries.check_limits(
        rows_df, limits_df, feeds_df, "feed_id", NUMERIC_FIELDS
    )


def record_count_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile actual and sender-declared counts per batch to detect missing or duplicate rows."""
    rows_df, batch_log_df = (
        read_table(spark, sf_dir, name) for name in ("person_rows", "batch_log")
    )
    return deliveries.reconcile_counts(rows_df, batch_log_df)


def column_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each raw column's type per feed, with counts of integer, decimal and text values."""
    return values.infer_types(
        read_table(spark, sf_dir, "person_rows"), PERSON_FIELDS, ["feed_id"]
    )


def value_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the character patterns in each raw column to detect formats that would fail to cast."""
    return values.count_value_patterns(
        read_table(spark, sf_dir, "person_rows"), PERSON_FIELDS
    )


def top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent values per feed and column to detect placeholder or stuck values."""
    rows_df = read_table(spark, sf_dir, "person_rows")
    return values.get_most_frequent_values(rows_df, PERSON_FIELDS, ["feed_id"])


def name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find names that count as distinct but differ only in case, whitespace or Unicode form."""
    variants_df = values.find_spelling_variants(
        read_table(spark, sf_dir, "person_rows"), "name"
    )
    return variants_df.withColumnRenamed("folded", "folded_name")


def candidate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the uniqueness of each single-column or composite candidate key."""
    return keys.profile_candidate_keys(
        read_table(spark, sf_dir, "person_rows"), KEY_CANDIDATES
    )


def missing_value_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which fields are missing or malformed together in each feed, which single counts hide."""
    rows_df = read_table(spark, sf_dir, "person_rows")
    return values.count_missing_patterns(rows_df, ["name"], NUMERIC_FIELDS, ["feed_id"])


def column_dependencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows that violate the functional dependencies in ``EXPECTED_DEPENDENCIES``."""
    rows_df = read_table(spark, sf_dir, "person_rows")
    return union_all(
        keys.profile_functional_dependencies(rows_df, *rule)
        for rule in EXPECTED_DEPENDENCIES
    )


def column_inclusions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find approximate inclusion dependencies between integer columns and flag foreign keys."""
    return keys.find_inclusion_dependencies(
        {name: read_table(spark, sf_dir, name) for name in LINKED_TABLES}
    )
