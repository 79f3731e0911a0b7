"""Render a profile as one line of text per column, chunked to support lines of any length."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, inline, lit, struct, when

from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.summaries import (
    TEXT_PREFIX,
    format_numeric_summary,
    format_text_suffix,
    report_label,
)
from fieldgauge.functions.text import SEPARATOR
from fieldgauge.operators.spec import STATISTICS, ProfileSpec
from fieldgauge.plans.joins import union_all

_PREFIX_CHUNK_NO = 0
_SUFFIX_CHUNK_NO = 2**63 - 1


def with_numeric_summaries(profiles_df: DataFrame, spec: ProfileSpec) -> DataFrame:
    """Add each numeric column's one-line summary to final profiles, as ``<column>_agg``."""

    def build_summary(column: str) -> Column:
        fields = ", ".join(f"{quoted(f'{column}_{s}')} AS {s}" for s in STATISTICS)
        return format_numeric_summary(expr(f"struct({fields})"))

    return profiles_df.withColumns(
        {f"{column}_agg": build_summary(column) for column in spec.numeric}
    )


def build_line_templates(
    summaries_df: DataFrame, spec: ProfileSpec, labelled: bool = True
) -> DataFrame:
    """Build report lines, minus their concatenated values, from ``with_numeric_summaries`` output.

    Each line has a 1-based ``position``, a ``field_name`` and a prefix (``opening``) that precedes
    the values. Text lines also have a suffix (``closing``); numeric lines are just the prefix.
    """

    def build_template(position: int, column: str) -> Column:
        if column in spec.text:
            prefix = lit(TEXT_PREFIX)
            suffix = format_text_suffix(quoted(f"{column}_unique"), "row_count")
        else:
            prefix = col(quoted(f"{column}_agg"))
            suffix = lit(None).cast("string")
        return struct(
            lit(position).alias("position"),
            lit(column).alias("field_name"),
            concat(lit(report_label(column) if labelled else ""), prefix).alias(
                "opening"
            ),
            suffix.alias("closing"),
        )

    indexed_columns = enumerate((*spec.text, *spec.numeric), start=1)
    return summaries_df.select(
        "*", inline(array(*(build_template(*item) for item in indexed_columns)))
    )


def build_line_chunks(
    templates_df: DataFrame,
    chunks_by_column: Mapping[str, DataFrame],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return full lines as chunks: keys, ``position``, ``field_name``, ``piece_no`` and ``text``.

    Concatenating ``text`` in ``piece_no`` order gives the line. ``chunks_by_column`` maps each text
    column, in report order, to a DataFrame of its ``joined`` values by keys and 1-based
    ``piece_no``.
    """
    stack_sql = f"stack(2, {_PREFIX_CHUNK_NO}L, opening, {_SUFFIX_CHUNK_NO}L, closing) AS (piece_no, text)"
    separator = when(col("piece_no") > 1, SEPARATOR).otherwise("")
    body_dfs = (
        chunks_df.select(
            *keys,
            lit(position).alias("position"),
            lit(column).alias("field_name"),
            "piece_no",
            concat(separator, "joined").alias("text"),
        )
        for position, (column, chunks_df) in enumerate(
            chunks_by_column.items(), start=1
        )
    )
    prefix_suffix_df = templates_df.selectExpr(
        *keys, "position", "field_name", stack_sql
    ).filter("text IS NOT NULL")
    return union_all([prefix_suffix_df, *body_dfs])
