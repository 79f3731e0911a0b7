"""Cluster near-duplicate embeddings using random-hyperplane locality-sensitive hashing (LSH).

Vectors that share a bucket in any hash table are compared exactly by matrix multiplication. Tasks
return counts and spanning edges rather than all pairs. Large groups of duplicates take linear
time: identical vectors are collapsed, and those near an oversized bucket's centroid form a clique.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exists,
    expr,
    forall,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_add,
    try_divide,
    zip_with,
)

from fieldgauge.llm.components import connected_components, to_star_edges
from fieldgauge.llm.expressions import let
from fieldgauge.llm.rows import deduplicate_by_id
from fieldgauge.llm.salting import SaltedGroupTable, member_count
from fieldgauge.llm.staging import stage, stage_with_cleanup
from fieldgauge.llm.tiles import block_layout, into_tiles
from fieldgauge.plans.joins import union_all

# Each hash table shuffles a full copy of the vectors, so limit how many are on disk at once.
_TABLES_PER_PASS = 4
_BUCKET_KEYS = ["table", "bucket"]
_MATCH_SCHEMA = "node long, root long, n_links long"


@dataclass(frozen=True)
class SignHashing:
    """LSH with ``tables`` hash tables, each keyed by the signs of ``bits`` random projections."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        threshold: float,
        miss_probability: float = 1e-5,
        bucket_rows: int = 512,
    ) -> "SignHashing":
        """Choose enough bits for small buckets and enough tables to find pairs at the threshold."""
        bits = max(4, math.ceil(math.log2(max(num_vectors, 1) / bucket_rows)))
        table_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits,
            (
                math.ceil(math.log(miss_probability, table_miss_prob))
                if table_miss_prob
                else 1
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket per table. Vectors of different dimensions never collide."""
        dim = vectors.shape[1]
        hyperplanes = np.random.default_rng(self.seed).normal(
            size=(dim, self.tables * self.bits)
        )
        signs = (vectors @ hyperplanes > 0).reshape(-1, self.tables, self.bits)
        return signs @ (1 << np.arange(self.bits)) | dim << self.bits


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    hashing: SignHashing | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Match each ``vec_id`` to those whose ``embedding`` has cosine similarity >= ``threshold``.

    Similarities use double precision. By default ``hashing`` is sized from the data so that a pair
    exactly at the threshold is missed with probability 1e-5. Buckets larger than ``block_rows``
    are split into blocks of that size without skipping any pairs.

    Returns ``vec_id``, ``n_links`` (the number of other vectors matched directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` (true for that smallest id). Vectors
    that are null, empty or zero, or contain a null or non-finite element, never match; nor do
    vectors of different dimensions. Rows with a null id are dropped, and the greatest embedding is
    kept for duplicate ids. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors = vectors.select(
        expr("bigint(vec_id) AS vec_id"), embedding.alias("embedding")
    )
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.filter(is_finite & exists("embedding", lambda x: x != 0))
    hashing = hashing or SignHashing.sized_for(valid_vectors.count(), threshold)

    def cluster_vectors() -> DataFrame:
        hash_all = partial(_hash_vectors, valid_vectors, threshold, hashing, block_rows)
        distinct = stage_with_cleanup(
            vectors.sparkSession, "labelled-vectors", hash_all
        )
        matches = _compare_in_buckets(distinct, threshold, hashing.tables, block_rows)
        degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        roots = connected_components(
            matches.filter("node != root").select("node", "root")
        )
        nodes = distinct.join(degrees, "node", "left").join(roots, "node", "left")
        matched_nodes = nodes.selectExpr(
            "embedding",
            "ifnull(n_links, 0) + copies - 1 AS n_links",
            "ifnull(root, node) AS root",
            "copies AS members",
        ).filter("n_links > 0")
        duplicates = SaltedGroupTable(matched_nodes, ["embedding"], "linked").join(
            valid_vectors, spread_by="vec_id"
        )
        assignments = stage(duplicates.drop("embedding"), "outcomes")
        return vectors.join(assignments, "vec_id", "left").selectExpr(
            "vec_id",
            "ifnull(n_links, 0) AS n_links",
            "ifnull(root, vec_id) AS component_id",
            "ifnull(root, vec_id) = vec_id AS kept",
        )

    return stage_with_cleanup(vectors.sparkSession, "near-vectors", cluster_vectors)


def _hash_vectors(
    vectors: DataFrame, threshold: float, hashing: SignHashing, block_rows: int
) -> DataFrame:
    """Return one ``node`` per distinct vector, with its ``copies``, ``buckets`` and clique."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                buckets = hashing.buckets(_scale_embeddings(dim_batch["embedding"]))
                yield dim_batch.append_column("buckets", pa.array(list(buckets)))

    by_embedding = vectors.groupBy("embedding")
    distinct = by_embedding.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    schema = f"{distinct.schema.toDDL()}, buckets array<long>"
    hashed = stage(distinct.mapInArrow(assign_buckets, schema), "hashed-vectors")
    oversized_members = _find_oversized_buckets(hashed, block_rows).join(
        _explode_buckets(hashed), spread_by="node"
    )
    cliques = stage(_find_clique_edges(hashed, oversized_members, threshold), "cliques")
    return hashed.join(cliques, "node", "left").selectExpr(
        *hashed.columns, "ifnull(root, node) AS component", "n_links AS clique_links"
    )


def _compare_in_buckets(
    hashed: DataFrame, threshold: float, tables: int, block_rows: int
) -> DataFrame:
    """Compare vectors per bucket, returning ``node``-``root`` edges with partial ``n_links``."""
    members = _explode_buckets(hashed).withColumn("weight", lit(1))
    oversized_members = _find_oversized_buckets(hashed, block_rows).join(
        members, spread_by="node", how="semi"
    )
    layout = block_layout(oversized_members, _BUCKET_KEYS, block_rows)
    members = members.withColumn("earlier", F.slice("buckets", 1, "table")).drop(
        "buckets"
    )

    def compare_in_tables(table_ids: tuple[int, ...]) -> DataFrame:
        table_members = members.filter(col("table").isin(*table_ids))
        tiles = into_tiles(table_members, layout, "node").groupBy(*_BUCKET_KEYS, "tile")
        return stage(
            tiles.applyInArrow(lambda tile: _link(tile, threshold), _MATCH_SCHEMA),
            "links",
        )

    clique_edges = hashed.selectExpr(
        "node", "component AS root", "clique_links AS n_links"
    ).dropna()
    return union_all(
        [
            clique_edges,
            *map(compare_in_tables, batched(range(tables), _TABLES_PER_PASS)),
        ]
    )


def _explode_buckets(hashed: DataFrame) -> DataFrame:
    return hashed.select("*", posexplode("buckets").alias(*_BUCKET_KEYS))


def _find_oversized_buckets(hashed: DataFrame, block_rows: int) -> SaltedGroupTable:
    sizes = (
        _explode_buckets(hashed)
        .groupBy(*_BUCKET_KEYS)
        .agg(count("*").alias("size"), member_count())
    )
    return SaltedGroupTable(
        sizes.filter(col("size") > block_rows), _BUCKET_KEYS, "crowded-buckets"
    )


def _find_clique_edges(
    hashed: DataFrame, oversized_members: DataFrame, threshold: float
) -> DataFrame:
    """Connect vectors within half the threshold angle of their largest bucket's centroid.

    By the triangle inequality every such pair matches, so they can be counted without comparison.
    """

    def dot(left: Column, right: Column) -> Column:
        return aggregate(zip_with(left, right, lambda x, y: x * y), lit(0.0), try_add)

    def normalise(vector: Column) -> Column:
        norm = sqrt(dot(vector, vector))
        return let(
            norm, lambda length: transform(vector, lambda x: try_divide(x, length))
        )

    largest_buckets = oversized_members.groupBy("node").agg(
        F.max(struct("size", *_BUCKET_KEYS)).alias("home")
    )
    direction = normalise(col("embedding").cast("array<double>")).alias("direction")
    candidates = stage(
        hashed.join(largest_buckets, "node").select(
            "node", "copies", "home", direction
        ),
        "crowds",
    )
    centroids = (
        candidates.select("home", posexplode("direction"))
        .groupBy("home", "pos")
        .agg(F.sum("col").alias("total"), member_count())
        .groupBy("home", "members")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"))
    )
    # The margin far exceeds floating-point error, so rounding cannot cause a false match.
    min_similarity = math.cos(math.acos(threshold) / 2) + 1e-9
    is_near = (
        dot(normalise(col("direction")), normalise(col("centre"))) >= min_similarity
    )
    members = (
        SaltedGroupTable(centroids, ["home"], "centres")
        .join(candidates, spread_by="node")
        .filter(is_near)
    )
    members = stage(members.select("node", "copies", "home"), "close-vectors")
    cliques = members.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size"), member_count()
    )
    edges = SaltedGroupTable(cliques, ["home"], "clique-sizes").join(
        members, spread_by="node"
    )
    return edges.selectExpr("node", "root", "size - copies AS n_links")


def _link(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare two blocks, or one with itself, counting each pair only in its first shared table."""
    nodes, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    left_block, right_block = tile["tile"][0].as_py().values()
    rows = np.flatnonzero(block_ids == left_block)
    columns = np.flatnonzero(block_ids == right_block)
    vectors = _scale_embeddings(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    similarities = (
        vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
    )
    match_rows, match_columns = np.nonzero(similarities >= threshold)
    is_unique_pair = (left_block != right_block) | (match_rows < match_columns)
    src = rows[match_rows[is_unique_pair]]
    dst = columns[match_columns[is_unique_pair]]
    for group_ids in (
        tile["component"].to_numpy(),
        *_to_matrix(tile["earlier"].combine_chunks()).T,
    ):
        is_new = group_ids[src] != group_ids[dst]
        src, dst = src[is_new], dst[is_new]

    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    roots = nodes.copy()
    leaf_indices, root_indices = to_star_edges(src, dst)
    roots[leaf_indices] = nodes[root_indices]
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))


def _scale_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact and keeps squares in range."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
