"""Distribution statistics for age and salary."""

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.operators import distributions
from fieldgauge.operators.clipping import clipped_profiles
from fieldgauge.queries.scopes import FEED_ROLLUP
from fieldgauge.sources.tables import NUMERIC_FIELDS, read_table


def numeric_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute age and salary histograms per feed, each with 20 equal-width bins."""
    rows_df = read_table(spark, sf_dir, "person_rows")
    return distributions.histograms(rows_df, NUMERIC_FIELDS, ["feed_id"])


def exact_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact age and salary medians, quartiles and tail percentiles, per feed and overall."""
    rows_df = read_table(spark, sf_dir, "person_rows")
    return distributions.quantiles(rows_df, NUMERIC_FIELDS, FEED_ROLLUP)


def numeric_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the per-feed stddev, skewness and kurtosis of age and salary in ``persons``."""
    return distributions.moments(
        read_table(spark, sf_dir, "persons"), NUMERIC_FIELDS, ["feed_id"]
    )


def age_salary_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the covariance and correlation of age and salary, per feed and overall."""
    rows_df = read_table(spark, sf_dir, "person_rows")
    return distributions.correlations(rows_df, "age", "salary", FEED_ROLLUP)


def salary_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find salary outliers within each feed using the interquartile range (IQR) rule."""
    persons_df = read_table(spark, sf_dir, "persons").select(
        "person_id", "feed_id", "salary"
    )
    return distributions.outliers(persons_df, "salary", ["feed_id"])


def clipped_salary_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each feed's salaries after iterative sigma clipping at three standard deviations."""
    return clipped_profiles(read_table(spark, sf_dir, "persons"), "salary", ["feed_id"])
