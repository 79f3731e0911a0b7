"""Near-duplicate detection by Jaccard similarity of shingle sets.

Documents with identical sets are deduplicated first. The rest are bucketed by a ``HammingIndex``.
Buckets with the same smallest id (the leader) are merged into a candidate group, so every pair
that shares a key is in a group. Tasks compare a group's members by Hamming distance and then on
their full sets, emitting only the edges needed to connect them. Candidate pairs are never
materialized.

A group too large for one task is split into blocks, which are first linked independently. This
connects a large cluster of near duplicates in linear time. Only the members still outside the
group's largest component are then compared with the other blocks, so no connection is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, least, octet_length, when

from fieldgauge.llm.batches import slice_batches, sizes_to_offsets, concat_ranges
from fieldgauge.llm.components import EDGE_SCHEMA, connected_components
from fieldgauge.llm.minhash import HammingIndex, chunk_index_key, shingle_sets
from fieldgauge.llm.rows import deduplicate_by_id, prefix_passthrough_columns
from fieldgauge.llm.salting import SaltedGroupTable, member_count
from fieldgauge.llm.staging import stage, stage_with_cleanup
from fieldgauge.llm.tiles import block_layout, into_tiles
from fieldgauge.operators.sketches import frequent_values
from fieldgauge.plans.joins import union_all

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_digest binary, signature array<long>"
)
_TILE_COLUMNS = ("leader", "tile", "doc_id", "component")
# Per-member overhead added to the text size, which bounds the number of members in a block.
_MEMBER_BYTES = 1024
# A signature has over a hundred keys, so default partitions would be too large to aggregate.
_SIGNATURES_PER_TASK = 10_000


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    index: HammingIndex = HammingIndex(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns each ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether it has that id). Every match is verified on the full sets. With
    the default index, the false negative rate is about 1e-5 at similarity 0.8 and 1e-7 at 0.85.

    A text shorter than ``shingle_words`` yields one shingle. Null and blank texts yield none and
    never match, even with each other. Long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids resolve to the greatest row. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    docs = deduplicate_by_id(
        prefix_passthrough_columns(docs).select("doc_id", "text"), "doc_id", "text"
    )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    similarity = _Similarity(
        exact_threshold, shingle_words, index, index.plausible_distance(threshold)
    )

    def assign_components() -> DataFrame:
        sketches = stage(docs.mapInArrow(similarity.sketch, _SKETCH_SCHEMA), "sketches")
        non_blank = sketches.filter("n_shingles > 0")
        blank = sketches.filter("n_shingles = 0")
        by_set = non_blank.groupBy("set_digest", "signature")
        distinct_sets = stage(
            by_set.agg(F.min("doc_id").alias("doc_id"), member_count()), "sets"
        )
        roots = _find_components(docs, distinct_sets, similarity, block_bytes)
        nodes = distinct_sets.selectExpr("set_digest", "doc_id AS node", "members")
        linked = nodes.join(roots, "node", "left").filter(
            "members > 1 OR root IS NOT NULL"
        )
        component_lookup = SaltedGroupTable(linked, ["set_digest"], "classes")
        component_id = coalesce("root", "node", "doc_id")
        return union_all(
            [component_lookup.join(non_blank, spread_by="doc_id", how="left"), blank]
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )

    return stage_with_cleanup(docs.sparkSession, "near-duplicates", assign_components)


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Drop near-duplicate rows, keeping all columns. ``kwargs`` go to ``find_near_duplicates``."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        find_near_duplicates(docs, **kwargs).filter("NOT kept").select("doc_id")
    )
    return docs.join(stage(duplicate_ids, "copies"), "doc_id", "anti")


@dataclass(frozen=True)
class _Similarity:
    """Sketching and similarity comparisons that run on the executors."""

    threshold: Fraction
    shingle_words: int
    index: HammingIndex
    max_distance: int

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], self.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "signature": list(self.index.signatures(sets)),
                }
            )

    def link(self, members: pa.Table) -> pa.Table:
        """Return a minimal set of edges connecting existing components with similar members."""
        text_batches = (batch["text"] for batch in slice_batches(members.to_batches()))
        sets = [
            shingles
            for texts in text_batches
            for shingles in shingle_sets(texts, self.shingle_words)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        symbols = self.index.symbols(
            members["signature"].combine_chunks().flatten().to_numpy()
        )

        # Only shingles that occur in at least two documents can be in an intersection.
        _, codes, doc_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_counts[codes] > 1
        shared_counts = np.add.reduceat(is_shared, sizes_to_offsets(sizes)[:-1])
        codes = codes[is_shared]
        starts = sizes_to_offsets(shared_counts)
        last_seen_in = np.full(len(doc_counts), -1, np.int32)

        initial_labels = members["component"].to_numpy()
        labels = initial_labels.copy()
        for i in range(1, len(sets)):
            max_overlap = np.minimum(shared_counts[:i], shared_counts[i])
            may_match = self._is_similar(max_overlap, sizes[:i] + sizes[i])
            candidates = np.flatnonzero(may_match & (labels[:i] != labels[i]))
            candidates = candidates[
                (symbols[candidates] != symbols[i]).sum(axis=1) <= self.max_distance
            ]
            if not candidates.size:
                continue
            last_seen_in[codes[starts[i] : starts[i + 1]]] = i
            hits = (
                last_seen_in[
                    codes[concat_ranges(starts[candidates], shared_counts[candidates])]
                ]
                == i
            )
            overlap = np.add.reduceat(
                hits, sizes_to_offsets(shared_counts[candidates])[:-1]
            )
            matches = candidates[
                self._is_similar(overlap, sizes[candidates] + sizes[i])
            ]
            labels_to_merge = np.append(labels[matches], labels[i])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        nodes, first_indices = np.unique(initial_labels, return_index=True)
        changed = labels[first_indices] != nodes
        return pa.table(
            {"node": nodes[changed], "root": labels[first_indices][changed]}
        )

    def _is_similar(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        union = size_sums - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def _find_candidate_keys(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return all shared index keys. Most unshared keys are pruned unless the input fits one task."""
    num_partitions = max(1, math.ceil(signatures.count() / _SIGNATURES_PER_TASK))
    repartitioned = signatures.repartition(num_partitions, "doc_id")
    if num_partitions == 1:
        return index.keys(repartitioned)
    hot_keys = SaltedGroupTable(
        _find_hot_keys(index.pieces(signatures), num_partitions), ["key"], "pieces"
    )
    pieces = hot_keys.join(index.pieces(repartitioned), spread_by="doc_id", how="left")
    shared = _find_shared_chunks(pieces, num_partitions).select(
        "doc_id", "number", "chunk"
    )
    chunks = stage(shared.distinct(), "shared-chunks")
    return index.chunk_keys(chunks.repartition(num_partitions, "doc_id"))


def _find_hot_keys(pieces: DataFrame, num_partitions: int) -> DataFrame:
    """Return each ``key`` with too many ``members`` to process in one task.

    The threshold is a quarter of a partition's pieces, clamped to between 0.01% and 0.1% of all
    pieces. The result therefore stays small at any scale, and joining it shuffles no pieces.
    """
    frequent = frequent_values(
        pieces, "key", share=1 / min(max(4 * num_partitions, 1000), 10_000)
    )
    hot_keys = frequent.selectExpr(
        "value AS key", "count_estimate AS members", "true AS crowded"
    )
    return hot_keys.filter("members > 1")


def _find_shared_chunks(pieces: DataFrame, num_partitions: int) -> DataFrame:
    """Return the pieces shared by multiple signatures.

    Hot keys (``crowded``) need no count, so they are salted by ``doc_id`` to avoid skew.
    """
    partition_keys = [chunk_index_key(), when(col("crowded"), col("doc_id"))]
    doc_count = count("*").over(Window.partitionBy(*partition_keys))
    counted = pieces.repartition(num_partitions, *partition_keys).withColumn(
        "holders", doc_count
    )
    return counted.filter("crowded OR holders > 1")


def _find_components(
    docs: DataFrame, distinct_sets: DataFrame, similarity: _Similarity, block_bytes: int
) -> DataFrame:
    """Return the component ``root`` of each distinct set (``node``) connected to a smaller id."""
    keys = _find_candidate_keys(distinct_sets, similarity.index)
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), member_count())
    leaders = SaltedGroupTable(buckets.filter("members > 1"), ["key"], "leaders")
    keys_with_leader = leaders.join(keys, spread_by="doc_id")
    candidate_groups = stage(
        keys_with_leader.select("leader", "doc_id").distinct(), "circles"
    )

    signatures = distinct_sets.select("doc_id", "signature").join(
        candidate_groups, "doc_id", "semi"
    )
    weight = octet_length("text").cast("long") + _MEMBER_BYTES
    texts = stage(
        docs.join(signatures, "doc_id").withColumn("weight", weight), "candidates"
    )
    members = candidate_groups.join(texts.select("doc_id", "weight"), "doc_id")
    num_blocks = least(ceil(F.sum("weight") / block_bytes), count("*") - 1)
    by_leader = members.groupBy("leader").agg(
        num_blocks.alias("blocks"), member_count()
    )
    group_sizes = SaltedGroupTable(by_leader, ["leader"], "circle-sizes")

    def find_edges(tiles: DataFrame) -> DataFrame:
        tiles_with_text = tiles.select(*_TILE_COLUMNS).join(texts, "doc_id")
        grouped = tiles_with_text.groupBy("leader", "tile")
        return stage(
            grouped.applyInArrow(lambda tile: similarity.link(tile), EDGE_SCHEMA),
            "links",
        )

    block_assignments = group_sizes.join(
        candidate_groups, spread_by="doc_id"
    ).selectExpr(
        "leader",
        "doc_id",
        "doc_id AS component",
        """explode(IF(doc_id = leader, sequence(0, blocks - 1),
                      array(pmod(xxhash64(leader, doc_id), blocks)))) AS tile""",
    )
    roots = connected_components(find_edges(block_assignments))
    if group_sizes.table.filter("blocks > 1").count() == 0:
        return roots
    labelled = (
        group_sizes.join(members, spread_by="doc_id")
        .filter("blocks > 1")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", coalesce("root", "doc_id"))
    )
    labelled = stage(labelled, "members")
    layout = block_layout(labelled, ["leader"], block_bytes)
    # Tiles usually contain few of the candidates. Staging gives Spark their size, so it shuffles
    # only those texts.
    tiles = stage(
        into_tiles(labelled, layout, "doc_id").select(*_TILE_COLUMNS), "tiles"
    )
    cross_block_edges = find_edges(tiles)
    return connected_components(roots.unionByName(cross_block_edges))
