"""Pairwise overlap of distinct values between groups.

A self-join would produce every pair of groups once per shared value. Instead, values are
aggregated by the set of groups they occur in. With those sets as the rows of a binary incidence
matrix M, and their value counts as weights w, the intersection sizes are the entries of
M.T @ diag(w) @ M. Each task computes a partial product over its own rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgauge.functions.identifiers import quoted
from fieldgauge.operators.rollups import count_values_by_group_set

# Batches that span more than this many groups are split to keep the matrices small.
MAX_MATRIX_WIDTH = 512


def value_overlap(df: DataFrame, column: str, key: str) -> DataFrame:
    """Compute distinct counts, intersection size and Jaccard similarity for pairs of groups.

    Only pairs that share at least one non-null value are returned.
    """
    group_sets_df = count_values_by_group_set(
        df.dropna(subset=[quoted(column), key]), column, key
    )
    sizes_df = (
        group_sets_df.selectExpr("explode(places) AS group_a", "value_count")
        .groupBy("group_a")
        .agg(F.sum("value_count").alias("values_a"))
    )
    key_type = df.schema[key].dataType.simpleString()
    intersections_df = (
        group_sets_df.mapInArrow(
            _intersections, f"group_a {key_type}, group_b {key_type}, shared bigint"
        )
        .groupBy("group_a", "group_b")
        .agg(F.sum("shared").alias("shared_values"))
    )
    return (
        intersections_df.join(sizes_df, "group_a")
        .join(sizes_df.toDF("group_b", "values_b"), "group_b")
        .selectExpr(
            "group_a",
            "group_b",
            "values_a",
            "values_b",
            "shared_values",
            "shared_values / (values_a + values_b - shared_values) AS similarity",
        )
    )


def _intersections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries above the diagonal of M.T @ diag(w) @ M for each batch."""
    for batch in batches:
        members = batch["places"].flatten()
        groups, column_indices = np.unique(
            members.to_numpy(zero_copy_only=False), return_inverse=True
        )
        if len(groups) > MAX_MATRIX_WIDTH and len(batch) > 1:
            yield from _intersections(
                iter((batch[: len(batch) // 2], batch[len(batch) // 2 :]))
            )
            continue
        # float64 matrix multiplication is fast, and exact for counts below 2**53.
        matrix = np.zeros((len(batch), len(groups)))
        matrix[
            np.repeat(np.arange(len(batch)), batch["places"].value_lengths()),
            column_indices,
        ] = 1
        product = (matrix.T * batch["value_count"].to_numpy()) @ matrix
        a, b = np.nonzero(np.triu(product, 1))
        yield pa.record_batch(
            {
                "group_a": pa.array(groups[a], members.type),
                "group_b": pa.array(groups[b], members.type),
                "shared": product[a, b].astype(np.int64),
            }
        )
