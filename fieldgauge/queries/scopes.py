"""Grouping sets and date columns for warehouse reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc

from fieldgauge.sources.tables import read_table

FEED_ROLLUP = {"feed": ["feed_id"], "all": []}
FEED_MONTH_CUBE = {
    "feed_month": ["feed_id", "month"],
    "feed": ["feed_id"],
    "month": ["month"],
    "all": [],
}


def read_rows_with_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``person_rows``, adding ``written_at`` truncated to its ``day`` and ``month``."""
    date_columns = {"day": to_date("written_at"), "month": trunc("written_at", "month")}
    return read_table(spark, sf_dir, "person_rows").withColumns(date_columns)
