"""Approximate profiling queries that trade a known error margin for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.operators import sketches
from fieldgauge.plans.workspace import write_intermediate
from fieldgauge.queries.scopes import FEED_ROLLUP, FEED_MONTH_CUBE, read_rows_with_dates
from fieldgauge.sources.tables import NUMERIC_FIELDS, PERSON_FIELDS, read_table

# Row location metadata that stays stable when the table is copied to another directory.
_ROW_LOCATION_COLUMNS = (
    "_metadata.file_name",
    "_metadata.file_size",
    "_metadata.row_index",
)


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column, per feed and overall."""
    rows_df = read_table(spark, sf_dir, "person_rows")
    feed_sketches_df = sketches.distinct_sketches(rows_df, PERSON_FIELDS, ["feed_id"])
    return sketches.distinct_estimates(feed_sketches_df, PERSON_FIELDS, FEED_ROLLUP)


def distinct_sketch_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily name sketches per feed and roll up distinct counts without rescanning rows."""
    rows_df = read_rows_with_dates(spark, sf_dir)
    daily_sketches_df = sketches.distinct_sketches(
        rows_df, ["name"], ["feed_id", "month", "day"]
    )
    saved_sketches_df = write_intermediate(daily_sketches_df, "name-sketches")
    estimates_df = sketches.distinct_estimates(
        saved_sketches_df, ["name"], FEED_MONTH_CUBE
    )
    return estimates_df.drop("field_name").withColumnRenamed("total_count", "row_count")


def approx_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate age and salary percentiles, per feed and overall."""
    rows_df = read_table(spark, sf_dir, "person_rows")
    return sketches.quantile_estimates(rows_df, NUMERIC_FIELDS, FEED_ROLLUP)


def approx_frequent_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return names found in at least 0.1% of rows with a non-null name, with estimated counts."""
    frequent_names_df = sketches.frequent_values(
        read_table(spark, sf_dir, "person_rows"), "name"
    )
    return frequent_names_df.toDF("name", "count_estimate", "named_rows")


def sampled_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the age and salary profile from a reproducible 10% random sample."""
    rows_df = read_table(spark, sf_dir, "person_rows")
    return sketches.sampled_estimates(rows_df, NUMERIC_FIELDS, _ROW_LOCATION_COLUMNS)
