"""Queries that train and apply models on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.models.batches import find_anomalies, score_batches
from fieldgauge.models.clusters import cluster_batches
from fieldgauge.models.column_roles import classify_columns
from fieldgauge.models.salaries import impute_salaries
from fieldgauge.operators.csv_layouts import column_values
from fieldgauge.sources.csv_archive import CsvArchive
from fieldgauge.sources.tables import read_table


def faulty_batch_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each batch is to be faulty, using a classifier trained on review labels."""
    rows_df, reviews_df = (
        read_table(spark, sf_dir, name) for name in ("person_rows", "batch_reviews")
    )
    return score_batches(rows_df, reviews_df)


def column_role_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the role of each column in each CSV file from its values, ignoring the header."""
    values_df = column_values(CsvArchive(read_table(spark, sf_dir, "csv_files")))
    return classify_columns(values_df, read_table(spark, sf_dir, "column_labels"))


def salary_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a salary for every row in ``persons`` and use it to impute missing salaries."""
    return impute_salaries(read_table(spark, sf_dir, "persons"))


def batch_profile_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group batches into eight clusters based on their profiles."""
    return cluster_batches(read_table(spark, sf_dir, "person_rows"))


def unlabelled_batch_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each batch with its feed's history and flag anomalies."""
    return find_anomalies(read_table(spark, sf_dir, "person_rows"))
