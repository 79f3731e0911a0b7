"""Column profiling queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fieldgauge.functions import aggregates
from fieldgauge.operators import concatenation, fields, recipes
from fieldgauge.operators.catalog import profile_catalog
from fieldgauge.operators.custom import apply_aggregate, apply_aggregates
from fieldgauge.operators.profile import profile, profile_partitions, profile_table
from fieldgauge.operators.report import (
    build_line_templates,
    build_line_chunks,
    with_numeric_summaries,
)
from fieldgauge.operators.spec import PERSON_PROFILE
from fieldgauge.sources.tables import NUMERIC_FIELDS, PERSON_FIELDS, read_table

DELIVERY_ORDER = ("batch_id", "line_no")
CATALOG = ("customer", "supplier", "part", "orders", "lineitem", "events", "persons")


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile all delivered names, ages and salaries in one scan, returning a single row."""
    return profile_table(
        read_table(spark, sf_dir, "person_rows"), ["name"], NUMERIC_FIELDS
    )


def catalog_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column of the catalog tables according to its data type."""
    return profile_catalog({name: read_table(spark, sf_dir, name) for name in CATALOG})


def partition_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each physical partition of the delivered rows to reveal data skew."""
    return profile_partitions(read_table(spark, sf_dir, "person_rows"), PERSON_PROFILE)


def profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full three-line report on delivered rows in chunks, with names in delivery order."""
    df = read_table(spark, sf_dir, "person_rows")
    name_chunks_df = concatenation.concatenate_in_chunks(df, "name", DELIVERY_ORDER)
    summary_df = with_numeric_summaries(profile(df, PERSON_PROFILE), PERSON_PROFILE)
    return build_line_chunks(
        build_line_templates(summary_df, PERSON_PROFILE), {"name": name_chunks_df}
    )


def cast_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the delivered rows with age and salary cast to double; malformed values become null."""
    df = read_table(spark, sf_dir, "person_rows").select(
        *DELIVERY_ORDER, *PERSON_FIELDS
    )
    return fields.cast_to_doubles(df, NUMERIC_FIELDS)


def record_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the delivered rows."""
    df = read_table(spark, sf_dir, "person_rows")
    return df.agg(aggregates.record_count().alias("record_count"))


def _aggregate_numeric_fields(
    df: DataFrame, agg_func: Callable[[str], Column], output_col: str
) -> DataFrame:
    agg_exprs = {
        field: struct(agg_func(field).alias(output_col)) for field in NUMERIC_FIELDS
    }
    return fields.aggregate_per_field(
        fields.cast_to_doubles(df, NUMERIC_FIELDS), agg_exprs
    )


def numeric_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sums of the delivered ages and salaries."""
    return _aggregate_numeric_fields(
        read_table(spark, sf_dir, "person_rows"), aggregates.numeric_sum, "sum_value"
    )


def numeric_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average delivered age and salary."""
    return _aggregate_numeric_fields(
        read_table(spark, sf_dir, "person_rows"), aggregates.numeric_avg, "avg_value"
    )


def numeric_min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum delivered age and salary."""
    return _aggregate_numeric_fields(
        read_table(spark, sf_dir, "person_rows"), aggregates.numeric_min, "min_value"
    )


def numeric_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the maximum delivered age and salary."""
    return _aggregate_numeric_fields(
        read_table(spark, sf_dir, "person_rows"), aggregates.numeric_max, "max_value"
    )


def numeric_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the delivered ages and salaries that parse as numbers."""
    df = read_table(spark, sf_dir, "person_rows")
    return _aggregate_numeric_fields(df, aggregates.numeric_count, "value_count")


def numeric_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sum, average, minimum, maximum and count of age and salary in ``persons``, per feed."""
    persons_df = read_table(spark, sf_dir, "persons")
    profiles_df = fields.numeric_profiles(persons_df, NUMERIC_FIELDS, ["feed_id"])
    return profiles_df.drop("null_count", "malformed_count")


def coerced_numeric_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each feed's age and salary text profiled as numbers, with what was missing or malformed."""
    df = read_table(spark, sf_dir, "person_rows")
    return fields.numeric_profiles(df, NUMERIC_FIELDS, ["feed_id"])


def string_total_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the names delivered by each feed, including nulls."""
    by_feed = read_table(spark, sf_dir, "person_rows").groupBy("feed_id")
    return by_feed.agg(aggregates.string_total_count("name").alias("total_count"))


def string_distinct_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact distinct, total and null counts for each raw text column."""
    return fields.distinct_counts(
        read_table(spark, sf_dir, "person_rows"), PERSON_FIELDS
    )


def string_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each batch's names concatenated in line order, with distinct and total counts."""
    df = read_table(spark, sf_dir, "person_rows")
    return concatenation.text_profiles(df, "name", ["batch_id"], ["line_no"])


def string_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate all names in delivery order, in numbered chunks of 1,000."""
    df = read_table(spark, sf_dir, "person_rows")
    return concatenation.concatenate_in_chunks(df, "name", DELIVERY_ORDER)


def grouped_string_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each feed's names in delivery order, in numbered chunks of 1,000."""
    df = read_table(spark, sf_dir, "person_rows")
    return concatenation.concatenate_in_chunks(df, "name", DELIVERY_ORDER, ["feed_id"])


def string_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feed's first 100 names in delivery order, with counts over all its rows."""
    df = read_table(spark, sf_dir, "person_rows")
    return concatenation.text_previews(df, "name", ["feed_id"], DELIVERY_ORDER)


def custom_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the root mean square of age and salary with a user-defined aggregate."""
    numeric_df = fields.cast_to_doubles(
        read_table(spark, sf_dir, "person_rows"), NUMERIC_FIELDS
    )
    rms_df = apply_aggregate(numeric_df, recipes.root_mean_square(), NUMERIC_FIELDS)
    return fields.unpivot_fields(rms_df, NUMERIC_FIELDS).select("field_name", "value.*")


def custom_aggregate_grouped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feed's three longest names, via a user-defined aggregate, and its name counts."""
    df = read_table(spark, sf_dir, "person_rows")
    longest_df = apply_aggregate(df, recipes.longest_values(3), ["name"], ["feed_id"])
    counts_df = concatenation.text_counts(df, "name", ["feed_id"])
    return longest_df.withColumnRenamed("name", "longest_names").join(
        counts_df, "feed_id"
    )


def custom_aggregates_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two user-defined aggregates in one scan: one over names, one over age and salary."""
    df = fields.cast_to_doubles(
        read_table(spark, sf_dir, "person_rows"), NUMERIC_FIELDS
    )
    stats_aggregate = recipes.number_statistics()
    agg_specs = {"name": (recipes.text_sizes(), "name")}
    agg_specs |= {field: (stats_aggregate, field) for field in NUMERIC_FIELDS}
    nested_df = apply_aggregates(df, agg_specs)
    field_paths = (
        (field.name, subfield)
        for field in nested_df.schema
        for subfield in field.dataType.names
    )
    return nested_df.select(
        *(
            col(name)[subfield].alias(f"{name}_{subfield}")
            for name, subfield in field_paths
        )
    )
