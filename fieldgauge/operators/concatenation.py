"""Ordered concatenation of a text column's values.

The concatenated text is as large as the column. ``text_profiles`` returns one string per group, so
it is bounded by the maximum string size; ``concatenate_in_chunks`` returns the same text with no
size limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    zip_with,
)

from fieldgauge.functions.aggregates import ordered_values, string_concat
from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.text import NULL_LITERAL, SEPARATOR, join_values
from fieldgauge.operators.profile import profile
from fieldgauge.operators.spec import ProfileSpec
from fieldgauge.plans.joins import LookupTable, join_null_safe
from fieldgauge.plans.ordering import get_top_n_per_group
from fieldgauge.plans.runs import collect_consecutive_rows
from fieldgauge.plans.workspace import write_intermediate

# Groups up to this size are sorted in a single task. Row size is text bytes plus a fixed overhead.
SMALL_GROUP_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 64


def text_profiles(
    df: DataFrame, column: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's ``concatenated`` values and its ``text_counts``.

    Values are sorted by ``order_by``, then by value. Group sizes are estimated first. Small groups
    are collected in a single task. Large groups are sorted, concatenated and counted in parallel,
    and only their finished chunks are collected into the final string.
    """
    quoted_column = quoted(column)
    size_expr = expr(
        f"sum(coalesce(octet_length({quoted_column}), 0) + {_ROW_OVERHEAD_BYTES}) AS _bytes"
    )
    group_sizes = df.groupBy(*keys).agg(size_expr)
    large_groups = LookupTable(
        group_sizes.filter(f"_bytes > {SMALL_GROUP_BYTES}").select(*keys), keys
    )
    if large_groups.is_empty():
        return _small_text_profiles(df, quoted_column, keys, order_by)

    large_group_rows = large_groups.join(df, "semi")
    chunks = concatenate_in_chunks(large_group_rows, column, order_by, keys)
    concatenated = concatenate_segments(chunks, "joined", keys, ["piece_no"])
    return join_null_safe(
        concatenated, text_counts(large_group_rows, column, keys), keys
    ).unionByName(
        _small_text_profiles(
            large_groups.join(df, "anti"), quoted_column, keys, order_by
        )
    )


def _small_text_profiles(
    df: DataFrame, quoted_column: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    collected = df.groupBy(*keys).agg(
        ordered_values(quoted_column, order_by).alias("_values")
    )
    return collected.select(
        *keys,
        join_values(col("_values")).alias("concatenated"),
        expr("bigint(size(array_distinct(_values))) AS unique_count"),
        expr("bigint(size(_values)) AS total_count"),
    )


def text_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's exact ``unique_count`` and ``total_count``, counting null as a value."""
    return profile(df, ProfileSpec(text=[column]), keys).selectExpr(
        *keys,
        f"{quoted(f'{column}_unique')} AS unique_count",
        "row_count AS total_count",
    )


def text_previews(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int = 100,
) -> DataFrame:
    """Return a ``preview`` of each group's first values and ``text_counts`` for the full group."""
    quoted_column = quoted(column)
    top_rows = get_top_n_per_group(
        df.select(*keys, *order_by, quoted_column),
        keys,
        [*order_by, quoted_column],
        limit,
    )
    previews = top_rows.groupBy(*keys).agg(
        string_concat(quoted_column, ["position"]).alias("preview")
    )
    return join_null_safe(previews, text_counts(df, column, keys), keys).selectExpr(
        *keys,
        "preview",
        f"total_count > {limit} AS truncated",
        "unique_count",
        "total_count",
    )


def concatenate_in_chunks(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    chunk_size: int = 1000,
) -> DataFrame:
    """Concatenate a column into consecutive chunks of ``chunk_size`` values.

    Each chunk has a 1-based ``piece_no``, a ``start_offset`` in code points, a ``value_count``
    and its ``joined`` text. Concatenating the chunks with the separator gives the full text.

    Values are shuffled once into sorted range partitions, evenly sized regardless of group skew,
    and stored in blocks. Chunks are built locally within each block; only those that cross a block
    boundary or end a group are shuffled again.
    """
    value = col(quoted(column))
    group_cols = [quoted(key) for key in keys]
    sort_cols = [*group_cols, *order_by, value]
    sorted_df = (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*sort_cols, "_source")
        .sortWithinPartitions(*sort_cols)
    )
    char_count = coalesce(length(value), lit(len(NULL_LITERAL))) + len(SEPARATOR)
    weights = {"_rows": lit(1), "_chars": char_count}
    blocks = collect_consecutive_rows(sorted_df, keys, {"_values": value}, weights)
    # Spark samples the range bounds, so materialize to give all readers the same partitioning.
    blocks = write_intermediate(blocks.withColumn("_range", spark_partition_id()))

    range_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    range_offsets = blocks.groupBy(*group_cols, "_range").agg(
        *(
            F.sum(F.sum(name)).over(preceding_window).alias(f"{name}_carried")
            for name in weights
        )
    )
    blocks_with_offsets = LookupTable(
        range_offsets.filter("_rows_carried > 0"), [*keys, "_range"]
    ).join(blocks, "left")
    start_offsets = (
        expr(f"{name}_before + ifnull({name}_carried, 0)") for name in weights
    )
    segments = blocks_with_offsets.select(
        *group_cols, inline(_split_block(col("_values"), *start_offsets, chunk_size))
    )

    is_full_chunk = col("value_count") == chunk_size
    partial_chunks = segments.filter(~is_full_chunk).groupBy(*group_cols, "piece_no")
    return segments.filter(is_full_chunk).unionByName(
        partial_chunks.agg(
            F.min("start_offset").alias("start_offset"),
            F.sum("value_count").alias("value_count"),
            string_concat("joined", ["start_offset"]).alias("joined"),
        )
    )


def _split_block(
    values: Column, rows_before: Column, chars_before: Column, chunk_size: int
) -> Column:
    """Split a block of values into segments at chunk boundaries."""
    offset_in_chunk = rows_before % chunk_size

    def build_segment(index: Column) -> Column:
        start = greatest(index * chunk_size - offset_in_chunk, lit(0))
        count = least((index + 1) * chunk_size - offset_in_chunk, size(values)) - start
        text = join_values(F.slice(values, (start + 1).cast("int"), count.cast("int")))
        return struct(count.alias("count"), text.alias("text"))

    def append_next_offset(offsets: Column, segment: Column) -> Column:
        char_count = length(segment["text"]) + len(SEPARATOR)
        return array_append(offsets, element_at(offsets, -1) + char_count)

    def to_chunk_struct(segment: Column, index: Column) -> Column:
        first_chunk_no = call_function("div", rows_before, lit(chunk_size)) + 1
        return struct(
            (first_chunk_no + index).alias("piece_no"),
            segment["offset"].alias("start_offset"),
            segment["count"].alias("value_count"),
            segment["text"].alias("joined"),
        )

    def assign_positions(segments: Column) -> Column:
        offsets = F.slice(
            aggregate(segments, array(chars_before), append_next_offset),
            1,
            size(segments),
        )
        with_offsets = zip_with(
            segments,
            offsets,
            lambda segment, offset: segment.withField("offset", offset),
        )
        return transform(with_offsets, to_chunk_struct)

    last_index = call_function(
        "div", offset_in_chunk + size(values) - 1, lit(chunk_size)
    )
    return transform(
        array(transform(sequence(lit(0), last_index), build_segment)), assign_positions
    )[0]


def concatenate_segments(
    segments: DataFrame, column: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Combine each group's text segments, in order, into a single ``concatenated`` string."""
    return segments.groupBy(*keys).agg(
        string_concat(column, order_by).alias("concatenated")
    )
