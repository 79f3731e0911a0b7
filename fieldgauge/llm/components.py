"""Compute connected components from an edge list."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from fieldgauge.llm.salting import SaltedGroupTable, member_count
from fieldgauge.llm.staging import stage

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same two columns, with endpoints in either order, and is read twice. Each
    task contracts its partition into star graphs. While stars from different tasks share nodes,
    each node is hooked to its minimum root and then to that root's root (pointer jumping), which
    at least halves long paths.
    """
    num_edges = edges.count()
    while True:
        partitioned = edges.repartition(max(1, math.ceil(num_edges / links_per_task)))
        stars = stage(
            partitioned.mapInArrow(
                partial(_contract_edges, links_per_task), EDGE_SCHEMA
            ),
            "stars",
        )
        endpoints_by_id = stars.selectExpr(
            "stack(2, node, 1, root, 0) AS (id, is_leaf)"
        ).groupBy("id")
        degrees = endpoints_by_id.agg(
            F.sum("is_leaf").alias("roots"), count("*").alias("links")
        )
        num_edges, num_shared_nodes = degrees.selectExpr(
            "sum(roots)", "count_if(roots > 0 AND links > 1)"
        ).first()
        if not num_shared_nodes:
            return stars
        edges = _hook_and_jump(stars)


def _hook_and_jump(stars: DataFrame) -> DataFrame:
    """Hook each node to its minimum root, then apply one round of pointer jumping.

    A node has at most one edge per task, but a root may have most of the edges, so the join on
    root is salted.
    """
    by_node = stars.groupBy("node").agg(F.min("root").alias("least"), member_count())
    min_roots = stage(by_node, "least-roots")
    hooked = stars.join(min_roots, "node").selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )
    root_sizes = min_roots.groupBy(col("least").alias("root")).agg(
        F.sum("members").alias("members")
    )
    root_parents = root_sizes.join(
        min_roots.selectExpr("node AS root", "least AS above"), "root", "left"
    )
    jumped = SaltedGroupTable(root_parents, ["root"], "roots").join(
        hooked, spread_by="node"
    )
    return jumped.select("node", coalesce("above", "root").alias("root")).distinct()


def _contract_edges(
    max_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs, buffering about ``max_edges`` edges at a time."""

    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        nodes, roots = to_star_edges(table["node"].to_numpy(), table["root"].to_numpy())
        return pa.record_batch({"node": nodes, "root": roots})

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > max_edges:
            yield contract(buffer)
            buffer = []
    if buffer:
        yield contract(buffer)


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
