"""Time-based profiles: cumulative, sliding-window and month-over-month.

The window functions here run over pre-aggregated daily metrics, never over input rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, date_from_unix_date, expr, lag

from fieldgauge.functions.aggregates import record_count
from fieldgauge.functions.identifiers import quoted
from fieldgauge.operators.fields import cast_to_finite
from fieldgauge.operators.profile import assemble_profiles, figures, metric_merge_exprs
from fieldgauge.operators.spec import ProfileSpec
from fieldgauge.plans.joins import join_null_safe, union_all
from fieldgauge.plans.ordering import compute_cumulative_counts


def compute_cumulative_profiles(
    df: DataFrame, spec: ProfileSpec, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative profile as of each date that has rows, ignoring null dates.

    Each value is counted in ``<text>_new`` on the date it is first seen, so the running total of
    that count is the exact distinct count.
    """
    dated_df = df.filter(f"{date_col} IS NOT NULL")
    group_cols = [*keys, date_col]
    window_sql = _build_day_window_sql(keys, date_col, "UNBOUNDED")
    daily_df = figures(dated_df, spec, group_cols)
    count_exprs = []
    for column in spec.text:
        first_seen_df = dated_df.groupBy(*keys, quoted(column)).agg(
            F.min(date_col).alias(date_col)
        )
        new_counts_df = first_seen_df.groupBy(*group_cols).agg(
            record_count().alias(f"{column}_new")
        )
        daily_df = join_null_safe(daily_df, new_counts_df, group_cols, "left")
        new_count_sql = f"coalesce({quoted(f'{column}_new')}, 0)"
        count_exprs += [
            expr(new_count_sql).alias(f"{column}_new"),
            expr(f"sum({new_count_sql}) OVER ({window_sql})").alias(f"{column}_unique"),
        ]
    return daily_df.select(
        *group_cols, *count_exprs, *metric_merge_exprs(spec, window_sql)
    ).selectExpr(
        *group_cols, *(quoted(f"{column}_new") for column in spec.text), *spec.results()
    )


def compute_sliding_profiles(
    df: DataFrame, spec: ProfileSpec, date_col: str, days: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Profile the trailing window of ``days`` calendar days ending on each date that has rows."""
    if days < 1:
        raise ValueError(f"a window needs at least one day, not {days}")
    dated_df = df.filter(f"{date_col} IS NOT NULL")
    group_cols = [*keys, date_col]
    window_exprs = metric_merge_exprs(
        spec, _build_day_window_sql(keys, date_col, str(days - 1))
    )
    partial_dfs = [
        figures(dated_df, spec, group_cols).select(*group_cols, *window_exprs)
    ]
    for column in spec.text:
        window_sizes = {f"{column}_unique": days}
        counts_df = _count_distinct_by_window(
            dated_df, column, keys, f"unix_date({date_col})", window_sizes
        )
        partial_dfs.append(
            counts_df.withColumn(date_col, date_from_unix_date("period"))
        )
    return assemble_profiles(partial_dfs, spec, group_cols).filter("row_count > 0")


def _build_day_window_sql(keys: Sequence[str], date_col: str, lookback: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY unix_date({date_col}) RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW"


def _count_distinct_by_window(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    period_sql: str,
    window_sizes: Mapping[str, int],
) -> DataFrame:
    """Return partial counts that sum to each named trailing window's distinct count per ``period``.

    ``period_sql`` gives a row's integer period index. The windows that contain a row are encoded
    as consecutive bits in a bitmap, with 64 periods per word. Combining a value's words with
    bitwise OR counts it once per window without shuffling it once per window.
    """
    last_word_sql = f"shiftright(_period + {max(window_sizes.values()) - 1}, 6)"
    words_df = (
        df.selectExpr(*keys, f"{quoted(column)} AS _value", f"{period_sql} AS _period")
        .selectExpr(
            "*", f"explode(sequence(shiftright(_period, 6), {last_word_sql})) AS _word"
        )
        .withColumn("_bit", expr("_period - 64 * _word"))
    )
    mask_sql = "shiftleft(-1L, greatest(_bit, 0)) & shiftrightunsigned(-1L, greatest(64 - {} - _bit, 0))"
    bitmaps = {
        quoted(name): f"bit_or({mask_sql.format(size)})"
        for name, size in window_sizes.items()
    }
    return (
        words_df.groupBy(*keys, "_value", "_word")
        .agg(*(expr(f"{bitmap_sql} AS {name}") for name, bitmap_sql in bitmaps.items()))
        .groupBy(*keys, "_word", *bitmaps)
        .agg(record_count().alias("_values"))
        .selectExpr("*", "explode(sequence(0, 63)) AS _bit")
        .filter(f"getbit({' | '.join(bitmaps)}, _bit) = 1")
        .selectExpr(
            *keys,
            "64 * _word + _bit AS period",
            *(f"_values * getbit({name}, _bit) AS {name}" for name in bitmaps),
        )
    )


def compute_monthly_drift(
    df: DataFrame,
    text_col: str,
    numeric_col: str,
    month_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compare each month, identified by its first day, with the previous calendar month.

    For groups with rows in both months, return each month's ``row_count`` and ``mean`` of finite
    values (prefixed with ``previous_`` for the earlier month), the number of distinct text values
    added (``new_values``) and removed (``lost_values``), and the Kolmogorov-Smirnov ``distance``
    between the two numeric distributions.
    """
    dated_df = df.filter(f"{month_col} IS NOT NULL")
    group_cols = [*keys, month_col]
    values_df = cast_to_finite(dated_df, [numeric_col]).selectExpr(
        *group_cols, f"{quoted(numeric_col)} AS value"
    )
    monthly_df = values_df.groupBy(*group_cols).agg(
        record_count().alias("row_count"), expr("coalesce(avg(value), 0D) AS mean")
    )
    window_sizes = {"in_month": 1, "in_either": 2}
    counts_df = _count_distinct_by_window(
        dated_df,
        text_col,
        keys,
        f"12 * year({month_col}) + month({month_col}) - 1",
        window_sizes,
    )
    counts_df = counts_df.withColumn(
        month_col, expr("add_months(make_date(0, 1, 1), period)")
    )

    metric_cols = ("row_count", "mean", "in_month")
    month_window = Window.partitionBy(*keys).orderBy(month_col)
    drift_df = (
        union_all([monthly_df, counts_df])
        .groupBy(*group_cols)
        .agg(*(expr(f"sum({name}) AS {name}") for name in (*metric_cols, "in_either")))
        .withColumns(
            {
                f"previous_{name}": lag(name).over(month_window)
                for name in (*metric_cols, month_col)
            }
        )
        .filter("row_count > 0 AND previous_row_count > 0")
        .filter(f"previous_{month_col} = add_months({month_col}, -1)")
        .selectExpr(
            *group_cols,
            "row_count",
            "previous_row_count",
            "in_either - previous_in_month AS new_values",
            "in_either - in_month AS lost_values",
            "mean",
            "previous_mean",
        )
    )
    return join_null_safe(
        drift_df,
        _compute_distribution_shift(values_df, month_col, keys),
        group_cols,
        "left",
    )


def _compute_distribution_shift(
    values_df: DataFrame, month_col: str, keys: Sequence[str]
) -> DataFrame:
    def cdf_gap_sql(current: str, previous: str) -> str:
        return f"abs(try_divide({current}, current_total) - try_divide({previous}, previous_total))"

    group_cols = [*keys, month_col]
    end_gap_sql = cdf_gap_sql("current_so_far", "previous_so_far")
    # Within a bucket, the CDF gap is largest if all of one month's values precede the other's.
    upper_bound_sql = f"""greatest({cdf_gap_sql("current_so_far", "previous_so_far - previous")},
        {cdf_gap_sql("current_so_far - current", "previous_so_far")})"""
    # Each value is used in its own month's comparison and, with a lag of 1, in the next month's.
    lagged_df = values_df.filter("value IS NOT NULL").selectExpr(
        "*", "explode(array(0, 1)) AS _lag"
    )
    cumulative_df = compute_cumulative_counts(
        lagged_df.withColumn(month_col, add_months(month_col, "_lag")),
        group_cols,
        {"current": "1 - _lag", "previous": "_lag"},
        may_matter=f"{upper_bound_sql} >= max({end_gap_sql}) OVER (PARTITION BY {', '.join(group_cols)})",
    )
    return cumulative_df.groupBy(*group_cols).agg(
        expr(f"max({end_gap_sql}) AS distance")
    )
