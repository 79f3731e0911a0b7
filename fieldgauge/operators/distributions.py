"""Distributions of numeric columns: histograms, quantiles, moments, correlation and outliers.

These operators accept text or numeric columns and use only values that parse as finite doubles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.numbers import is_finite
from fieldgauge.operators.fields import (
    cast_to_doubles,
    cast_to_finite,
    unpivot_numeric_fields,
    unpivot_fields,
)
from fieldgauge.operators.rollups import (
    Scopes,
    explode_scopes,
    scope_keys,
    with_grand_total,
)
from fieldgauge.plans.joins import LookupTable
from fieldgauge.plans.ordering import compute_cumulative_counts

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def histograms(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Count values in equal-width bins between each group's min and max, including empty bins."""
    group_cols = [*keys, "field_name"]
    values = unpivot_numeric_fields(df, columns, keys)
    min_max_exprs = expr("min(value) AS min_value"), expr("max(value) AS max_value")
    bounds = LookupTable(values.groupBy(*group_cols).agg(*min_max_exprs), group_cols)

    position_sql = f"try_divide({bins} * (value - min_value), max_value - min_value)"
    binned = bounds.join(values).selectExpr(
        "*", f"int(least(coalesce({position_sql}, 0), {bins - 1})) AS bin"
    )
    all_bins = bounds.table.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*group_cols, "bin", "min_value", "max_value")
        .agg(count("value").alias("value_count"))
    )


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the nearest-rank ``value`` for each requested ``percent``, an integer from 1 to 100."""
    if not all(percent in range(1, 101) for percent in percents):
        raise ValueError(
            f"percents must be whole numbers from 1 to 100, not {percents}"
        )
    rank_sql = "(percent * count_total + 99) div 100"
    matching_percents_sql = f"""filter(array({", ".join(str(int(percent)) for percent in percents)}),
        percent -> {rank_sql} > count_so_far - count AND {rank_sql} <= count_so_far)"""
    ranked = compute_cumulative_counts(
        df, keys, {"count": "1"}, may_matter=f"size({matching_percents_sql}) > 0"
    )
    return ranked.selectExpr(
        *keys,
        f"explode({matching_percents_sql}) AS percent",
        "value",
        "count_total AS value_count",
    )


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    scopes: Scopes,
    percents: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Compute exact percentiles per scope, group and column, without interpolation."""
    keys = scope_keys(scopes)
    values = explode_scopes(unpivot_numeric_fields(df, columns, keys), scopes)
    return nearest_rank_percentiles(values, ["scope", *keys, "field_name"], percents)


def outliers(
    df: DataFrame, column: str, keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return rows over ``iqr_multiplier`` interquartile ranges outside their group's quartiles.

    Adds the columns ``side`` ('low' or 'high'), ``lower_fence`` and ``upper_fence``.
    """
    quartiles = (
        nearest_rank_percentiles(
            unpivot_numeric_fields(df, [column], keys), keys, (25, 75)
        )
        .groupBy(*keys)
        .agg(F.min("value").alias("q1"), F.max("value").alias("q3"))
    )
    margin_sql = f"{float(iqr_multiplier)}D * (q3 - q1)"
    fences = quartiles.selectExpr(
        *keys, f"q1 - {margin_sql} AS lower_fence", f"q3 + {margin_sql} AS upper_fence"
    )
    value = expr(f"try_cast({quoted(column)} AS double)")
    side = when(value < col("lower_fence"), "low").when(
        value > col("upper_fence"), "high"
    )
    return (
        LookupTable(fences, keys)
        .join(df.filter(is_finite(value)))
        .select(
            *map(quoted, df.columns), side.alias("side"), "lower_fence", "upper_fence"
        )
        .filter("side IS NOT NULL")
    )


def moments(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, skewness and excess kurtosis.

    The first pass finds each group's minimum and the second shifts the values by it, to avoid
    losing precision when values are large and close together.
    """
    group_cols = [*keys, "field_name"]
    values = unpivot_fields(cast_to_finite(df, columns), columns, keys)
    minimums = LookupTable(
        values.groupBy(*group_cols).agg(F.min("value").alias("origin")), group_cols
    )
    return (
        minimums.join(values)
        .withColumn("distance", expr("value - origin"))
        .groupBy(*group_cols)
        .agg(
            expr("count(distance) AS value_count"),
            expr("coalesce(avg(value), 0D) AS avg_value"),
            expr("stddev_samp(distance) AS std_dev"),
            expr("skewness(distance) AS skew"),
            expr("kurtosis(distance) AS excess_kurtosis"),
        )
    )


def correlations(
    df: DataFrame, x_column: str, y_column: str, scopes: Scopes
) -> DataFrame:
    """Compute ``pair_count``, sample ``covariance`` and Pearson ``correlation`` of two columns."""
    keys = scope_keys(scopes)
    raw_pairs = df.selectExpr(
        *keys, f"{quoted(x_column)} AS x", f"{quoted(y_column)} AS y"
    )
    both_finite = is_finite("x") & is_finite("y")
    pairs = cast_to_doubles(raw_pairs, ["x", "y"]).withColumns(
        {name: when(both_finite, col(name)) for name in ("x", "y")}
    )
    has_variance_sql = "min(x) < max(x) AND min(y) < max(y)"
    coefficient_sql = "try_divide(covar_samp(x, y), stddev_samp(x) * stddev_samp(y))"
    return (
        with_grand_total(explode_scopes(pairs, scopes), scopes)
        .groupBy("scope", *keys)
        .agg(
            expr("count(x) AS pair_count"),
            expr(
                f"if(count(x) < 2 OR {has_variance_sql}, covar_samp(x, y), 0D) AS covariance"
            ),
            expr(f"if({has_variance_sql}, {coefficient_sql}, NULL) AS correlation"),
        )
    )
