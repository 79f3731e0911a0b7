"""Profiles with one row per column, and shared casting and reshaping helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    struct,
    when,
)

from fieldgauge.functions.aggregates import numeric_profile, record_count
from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.numbers import as_double, is_finite


def project(df: DataFrame, **sources: str) -> DataFrame:
    """Select columns as ``alias=source``, using the leftmost case-insensitive match."""
    names = [name.lower() for name in df.columns]
    if missing := [
        source for source in sources.values() if source.lower() not in names
    ]:
        raise ValueError(f"no such columns: {missing}; the table has {df.columns}")
    by_position = df.toDF(*(f"_{i}" for i in range(len(names))))
    return by_position.select(
        *(
            col(f"_{names.index(source.lower())}").alias(alias)
            for alias, source in sources.items()
        )
    )


def cast_to_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double; malformed text becomes null."""
    return df.withColumns({c: as_double(col(quoted(c))) for c in columns})


def cast_to_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns like ``cast_to_doubles``, also replacing NaN and infinite values with null."""
    finite_exprs = {c: when(is_finite(quoted(c)), col(quoted(c))) for c in columns}
    return cast_to_doubles(df, columns).withColumns(finite_exprs)


def unpivot_fields(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into rows of keys, ``field_name`` and ``value``."""
    return df.unpivot(list(keys), [quoted(c) for c in columns], "field_name", "value")


def unpivot_numeric_fields(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns like ``unpivot_fields``, keeping only values that parse as finite doubles."""
    return unpivot_fields(cast_to_doubles(df, columns), columns, keys).filter(
        is_finite("value")
    )


def aggregate_per_field(
    df: DataFrame, aggregates: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Run one struct-valued aggregate per field in a single pass, returning a row for each.

    Unpivoting after the aggregation reshapes a few result rows instead of every input value, and
    gives each field a row even for empty input.
    """
    results = create_map(
        *(c for name, agg in aggregates.items() for c in (lit(name), agg))
    )
    return (
        df.groupBy(*keys)
        .agg(results.alias("_results"))
        .select(*keys, explode("_results").alias("field_name", "_result"))
        .select(*keys, "field_name", "_result.*")
    )


def numeric_profiles(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    scale: int | None = None,
) -> DataFrame:
    """Compute numeric statistics for each column, with counts of null and malformed values."""
    numeric_cols = {
        f"_number_{i}": as_double(col(quoted(c))) for i, c in enumerate(columns)
    }
    aggregates = {
        column: struct(
            numeric_profile(numeric_col, scale).alias("numbers"),
            count(quoted(column)).alias("filled"),
            record_count().alias("rows"),
        )
        for column, numeric_col in zip(columns, numeric_cols)
    }
    return aggregate_per_field(
        df.withColumns(numeric_cols), aggregates, keys
    ).selectExpr(
        *keys,
        "field_name",
        *(f"numbers.{stat} AS {stat}_value" for stat in ("sum", "avg", "min", "max")),
        "numbers.count AS value_count",
        "rows - filled AS null_count",
        "filled - numbers.count AS malformed_count",
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``unique_count``, ``total_count`` and ``null_count``.

    Null counts as a distinct value.
    """
    value_counts = unpivot_fields(df, columns).groupBy("field_name", "value").count()
    all_fields = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("field_name")
    )
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            expr("count(count) AS unique_count"),
            expr("coalesce(sum(count), 0) AS total_count"),
            expr("coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_count"),
        )
    )
