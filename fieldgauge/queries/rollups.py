"""Profile rollups by feed, age band and time period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldgauge.functions.numbers import bucket_lower_bound
from fieldgauge.operators import timeline
from fieldgauge.operators.fields import cast_to_doubles
from fieldgauge.operators.hierarchy import profile_subtrees
from fieldgauge.operators.overlap import value_overlap
from fieldgauge.operators.profile import profile
from fieldgauge.operators.rollups import profile_scopes
from fieldgauge.operators.spec import PERSON_PROFILE
from fieldgauge.queries.scopes import FEED_MONTH_CUBE, read_rows_with_dates
from fieldgauge.sources.tables import read_table


def profile_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile rows by feed and month, with exact subtotals and an exact grand total."""
    return profile_scopes(
        read_rows_with_dates(spark, sf_dir), PERSON_PROFILE, FEED_MONTH_CUBE
    )


def profile_by_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile rows by ten-year age band; band 100 is open-ended and -1 holds null or invalid ages."""
    rows_df = cast_to_doubles(read_table(spark, sf_dir, "person_rows"), ["age"])
    banded_df = rows_df.withColumn(
        "age_band", bucket_lower_bound(col("age"), width=10, top=100)
    )
    return profile(banded_df, PERSON_PROFILE, ["age_band"])


def running_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a cumulative profile through each day, with a count of names first seen that day."""
    profiles_df = timeline.compute_cumulative_profiles(
        read_rows_with_dates(spark, sf_dir), PERSON_PROFILE, "day"
    )
    return profiles_df.withColumnRenamed("name_new", "new_names")


def rolling_week_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each feed over a trailing seven-day window for every day on which it has data."""
    rows_df = read_rows_with_dates(spark, sf_dir)
    return timeline.compute_sliding_profiles(
        rows_df, PERSON_PROFILE, "day", days=7, keys=["feed_id"]
    )


def monthly_profile_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure month-over-month drift per feed: row count, new and lost names, and salary shift."""
    rows_df = read_rows_with_dates(spark, sf_dir)
    return timeline.compute_monthly_drift(
        rows_df, "name", "salary", "month", ["feed_id"]
    ).selectExpr(
        "feed_id",
        "month",
        "row_count",
        "previous_row_count",
        "new_values AS new_names",
        "lost_values AS lost_names",
        "mean AS salary_avg",
        "previous_mean AS previous_salary_avg",
        "distance AS salary_distance",
    )


def feed_name_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the names shared by each pair of feeds to find feeds that deliver the same people."""
    overlap_df = value_overlap(
        read_table(spark, sf_dir, "person_rows"), "name", "feed_id"
    )
    return overlap_df.toDF(
        "feed_a", "feed_b", "names_a", "names_b", "shared_names", "similarity"
    )


def feed_tree_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each feed together with all its descendants in the feed hierarchy."""
    rows_df, feeds_df = (
        read_table(spark, sf_dir, name) for name in ("person_rows", "feeds")
    )
    profiles_df = profile_subtrees(
        rows_df, feeds_df, PERSON_PROFILE, "feed_id", "parent_feed_id"
    )
    return profiles_df.withColumnRenamed("subtree_size", "subtree_feeds")
