"""Compact aggregation states: the partial profile of one shard, such as a file, in a single row.

A text column's ``<column>_state`` is ``struct<joined, uniq, has_null, n>`` and a numeric one's is
``struct<total, lowest, highest, n>``. A state that is null or lacks a positive ``n`` is empty,
regardless of its other fields. A text state's ``n`` is the shard's row count; a profile without
text columns stores that in ``row_count``. States do not support counters or weights.

States are intended for shards of bounded size. To merge an arbitrary number of them, they are
converted to partial aggregates, whose cells do not grow with the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    flatten,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from fieldgauge.functions.aggregates import ordered_values, record_count
from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.numbers import as_double
from fieldgauge.functions.text import join_values
from fieldgauge.operators.concatenation import text_profiles
from fieldgauge.operators.profile import (
    assemble_profiles,
    to_metric_rows,
    finish_tally,
    metric_merge_exprs,
    to_distinct_value_rows,
)
from fieldgauge.operators.rollups import (
    Scopes,
    explode_scopes,
    scope_keys,
    scoped_unique_counts,
    with_grand_total,
)
from fieldgauge.operators.spec import MAX_SQL, MIN_SQL, ProfileSpec
from fieldgauge.plans.joins import join_null_safe, union_all
from fieldgauge.plans.runs import collect_consecutive_rows

BLOCK_ROWS = 10_000


def _state_column(column: str) -> str:
    return quoted(f"{column}_state")


def _state_field(column: str, field: str) -> str:
    """Return SQL that reads a state field, or null if the state is empty."""
    return f"if({_state_column(column)}.n > 0, {_state_column(column)}.{field}, NULL)"


def _any_joined_text_missing(column: str) -> Column:
    return F.expr(
        f"bool_or({_state_column(column)}.n > 0 AND {_state_column(column)}.joined IS NULL)"
    )


def _numeric_state(
    column: str, sum_sql: str, min_sql: str, max_sql: str, count_sql: str
) -> Column:
    return F.expr(f"""struct(
            coalesce(sum({sum_sql}), 0D) AS total,
            {MIN_SQL.format(min_sql)} AS lowest,
            {MAX_SQL.format(max_sql)} AS highest,
            coalesce(sum({count_sql}), 0) AS n
        ) AS {_state_column(column)}""")


def _build_text_state(
    column: str, joined: Column, values: Column, has_null_sql: str, count_sql: str
) -> Column:
    return struct(
        joined.alias("joined"),
        sort_array(array_compact(array_distinct(values))).alias("uniq"),
        F.expr(f"coalesce(bool_or({has_null_sql}), false) AS has_null"),
        F.expr(f"coalesce(sum({count_sql}), 0) AS n"),
    ).alias(f"{column}_state")


def build_block_states(
    df: DataFrame, spec: ProfileSpec, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build one state per ``block`` of consecutive rows in each group.

    Sorting a group's states by ``block`` preserves row order. The last ``order_by`` column must
    be an integer that makes the ordering unique, which bounds the block size.
    """
    numeric_aliases = {f"_number_{i}": c for i, c in enumerate(spec.numeric)}
    *leading_cols, last_col = order_by
    block_exprs = [*map(col, leading_cols), F.expr(f"{last_col} div {BLOCK_ROWS}")]
    block_cols = {f"_block_{i}": expr for i, expr in enumerate(block_exprs)}
    casts = {
        name: F.expr(f"try_cast({quoted(c)} AS double)")
        for name, c in numeric_aliases.items()
    }
    agg_exprs = [] if spec.text else [record_count().alias("row_count")]
    for column in spec.text:
        values = ordered_values(quoted(column), order_by[-1:])
        is_null_sql = f"{quoted(column)} IS NULL"
        agg_exprs.append(
            _build_text_state(column, join_values(values), values, is_null_sql, "1")
        )
    agg_exprs += [
        _numeric_state(c, x, x, x, f"int({x} IS NOT NULL)")
        for x, c in numeric_aliases.items()
    ]
    return (
        df.withColumns(block_cols | casts)
        .groupBy(*keys, *block_cols)
        .agg(*agg_exprs)
        .withColumn("block", struct(*block_cols))
        .drop(*block_cols)
    )


def build_scan_states(
    df: DataFrame,
    spec: ProfileSpec,
    keys: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Build states like ``build_block_states``, but from pre-sorted rows and without a shuffle.

    Each state includes its ``row_count``, and a ``block`` if ``order_by`` is given.
    """
    columns = {
        f"_text_{i}": col(quoted(c)).cast("string") for i, c in enumerate(spec.text)
    }
    columns |= {
        f"_number_{i}": as_double(col(quoted(c))) for i, c in enumerate(spec.numeric)
    }
    output_cols = [*map(quoted, keys), "row_count"]
    if order_by:
        columns["_place"] = col(order_by[-1])
        output_cols.append(
            struct(*order_by[:-1], get("_place", 0).alias("first")).alias("block")
        )
    for i, column in enumerate(spec.text):
        array_col = f"_text_{i}"
        state = struct(
            join_values(col(array_col)).alias("joined"),
            F.expr(f"array_except({array_col}, array(string(NULL))) AS uniq"),
            F.expr(f"exists({array_col}, text -> text IS NULL) AS has_null"),
            col("row_count").alias("n"),
        )
        output_cols.append(state.alias(f"{column}_state"))
    for i, column in enumerate(spec.numeric):
        numbers_col = f"_number_{i}"
        max_sql = f"array_max(_number_{i})"
        state = f"""struct(
            aggregate({numbers_col}, 0D, (total, x) -> total + ifnull(x, 0D)) AS total,
            if(isnan({max_sql}), {max_sql}, array_min({numbers_col})) AS lowest,
            {max_sql} AS highest,
            bigint(size(array_compact({numbers_col}))) AS n)"""
        output_cols.append(F.expr(state).alias(f"{column}_state"))
    run_keys = list(dict.fromkeys([*keys, *order_by[:-1]]))
    return collect_consecutive_rows(
        df, run_keys, columns, {"row_count": lit(1)}
    ).select(output_cols)


def combine_states(
    states_df: DataFrame,
    spec: ProfileSpec,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Merge each group's states into one state, which must fit in a single cell.

    Empty states are ignored. ``joined`` is null if any non-empty state is missing its text.
    """
    agg_exprs = [] if spec.text else [F.sum("row_count").alias("row_count")]
    for column in spec.text:
        joined = F.expr(_state_field(column, "joined"))
        distinct_values = F.expr(_state_field(column, "uniq"))
        concatenated = join_values(array_compact(ordered_values(joined, order_by)))
        text = when(_any_joined_text_missing(column), None).otherwise(concatenated)
        values = flatten(collect_list(distinct_values))
        agg_exprs.append(
            _build_text_state(
                column,
                text,
                values,
                _state_field(column, "has_null"),
                _state_field(column, "n"),
            )
        )
    for column in spec.numeric:
        fields = (
            _state_field(column, name) for name in ("total", "lowest", "highest", "n")
        )
        agg_exprs.append(_numeric_state(column, *fields))
    return states_df.groupBy(*keys).agg(*agg_exprs)


def extract_state_metrics(
    states_df: DataFrame,
    spec: ProfileSpec,
    keys: Sequence[str],
    identity: str | None = None,
) -> DataFrame:
    """Extract metric columns from states, dropping duplicates with the same ``identity``, if given."""
    row_count_sql = _state_field(spec.text[0], "n") if spec.text else "row_count"
    columns = [*keys, f"{row_count_sql} AS row_count"]
    for c in spec.numeric:
        columns += [
            f"{spec.addend(_state_field(c, 'total'))} AS {quoted(f'{c}_sum')}",
            f"{_state_field(c, 'lowest')} AS {quoted(f'{c}_min')}",
            f"{_state_field(c, 'highest')} AS {quoted(f'{c}_max')}",
            f"{_state_field(c, 'n')} AS {quoted(f'{c}_count')}",
        ]
    if identity is None:
        return states_df.selectExpr(*columns)
    return (
        states_df.selectExpr(*columns, f"{identity} AS _identity")
        .distinct()
        .drop("_identity")
    )


def explode_state_values(
    states_df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Explode each text state's distinct values into rows, adding a null if ``has_null`` is set."""
    values_sql = f"array_compact(coalesce({_state_field(column, 'uniq')}, array()))"
    null_sql = f"if({_state_field(column, 'has_null')}, array(string(NULL)), array())"
    return states_df.selectExpr(
        *keys, f"explode(concat({values_sql}, {null_sql})) AS {quoted(column)}"
    )


def states_to_partial_aggregates(
    states_df: DataFrame,
    spec: ProfileSpec,
    keys: Sequence[str],
    identity: str | None = None,
) -> DataFrame:
    """Convert states to partial aggregates that merge with each other and with those of raw rows."""
    value_dfs = (
        to_distinct_value_rows(explode_state_values(states_df, c, keys), c, keys)
        for c in spec.text
    )
    return union_all(
        [
            to_metric_rows(extract_state_metrics(states_df, spec, keys, identity)),
            *value_dfs,
        ]
    )


def merge_states(
    states_df: DataFrame,
    spec: ProfileSpec,
    keys: Sequence[str] = (),
    identity: str | None = None,
) -> DataFrame:
    """Merge each group's states into a final profile without reading the source rows."""
    return finish_tally(
        states_to_partial_aggregates(states_df, spec, keys, identity), spec, keys
    )


def concat_state_texts(
    states_df: DataFrame, column: str, keys: Sequence[str], identity: str
) -> DataFrame:
    """Concatenate each group's ``joined`` strings into ``concatenated``, ordered by ``identity``.

    The result is empty if all states are empty, and null if a non-empty state is missing its text.
    """
    missing_flags_df = states_df.groupBy(*keys).agg(
        _any_joined_text_missing(column).alias("lost")
    )
    texts_df = states_df.selectExpr(
        *keys, identity, f"{_state_field(column, 'joined')} AS joined"
    )
    concatenated_df = text_profiles(
        texts_df.filter("joined IS NOT NULL").distinct(), "joined", keys, [identity]
    )
    return join_null_safe(missing_flags_df, concatenated_df, keys, "left").selectExpr(
        *keys, "if(lost, NULL, coalesce(concatenated, '')) AS concatenated"
    )


def tree_merge_states(
    states_df: DataFrame,
    spec: ProfileSpec,
    scopes: Scopes,
    identity: str | None = None,
    depth: int = 2,
    fan_in: int = 64,
) -> DataFrame:
    """Merge a large number of states into profiles at several scopes using tree aggregation.

    Each of the ``depth - 1`` intermediate levels merges the metrics of ``fan_in`` branches into
    one, so few rows reach the final aggregation. Distinct value sets do not shrink under tree
    aggregation, so they are partitioned by value instead.
    """
    keys = scope_keys(scopes)
    metrics_df = extract_state_metrics(states_df, spec, keys, identity)
    metrics_df = metrics_df.withColumn("_branch", spark_partition_id())
    for _ in range(depth - 1):
        parent_branch = F.expr(f"_branch div {fan_in} AS _branch")
        metrics_df = metrics_df.groupBy(*keys, parent_branch).agg(
            *metric_merge_exprs(spec)
        )
    partial_dfs = [with_grand_total(explode_scopes(metrics_df, scopes), scopes)]
    partial_dfs += [
        scoped_unique_counts(explode_state_values(states_df, c, keys), c, scopes)
        for c in spec.text
    ]
    return assemble_profiles(partial_dfs, spec, ["scope", *keys])


def finalize_numeric_state(column: str) -> Column:
    """Convert a numeric state to ``struct<sum, avg, min, max, count>``."""
    state = _state_column(column)
    return F.expr(f"""struct(
            if({state}.n > 0, {state}.total, 0D) AS sum,
            if({state}.n > 0, {state}.total / {state}.n, 0D) AS avg,
            {_state_field(column, "lowest")} AS min,
            {_state_field(column, "highest")} AS max,
            coalesce({_state_field(column, "n")}, 0) AS count
        )""")


def finalize_text_state(column: str) -> Column:
    """Convert a text state to ``struct<concatenated, unique_count, total_count>``."""
    state = _state_column(column)
    distinct_count_sql = f"size(array_compact(array_distinct(coalesce({_state_field(column, 'uniq')}, array()))))"
    return F.expr(f"""struct(
            if({state}.n > 0, {state}.joined, '') AS concatenated,
            {distinct_count_sql} + if({_state_field(column, "has_null")}, 1L, 0L) AS unique_count,
            coalesce({_state_field(column, "n")}, 0) AS total_count
        )""")
