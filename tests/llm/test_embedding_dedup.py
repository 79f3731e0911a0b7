"""Test sign-hashing deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldgauge.llm import embedding_dedup, queries
from fieldgauge.llm.embedding_dedup import SignHashing, find_near_duplicate_vectors
from tests.llm.corpora import collect_by_id, find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def compute_expected_clusters(vectors):
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = matrix @ matrix.T >= 0.95
    roots = find_connected_components(
        ids, ((ids[i], ids[j]) for i, j in np.argwhere(adjacency))
    )
    return {
        k: (k, n - 1, roots[k], roots[k] == k)
        for k, n in zip(ids, adjacency.sum(axis=1))
    }


def test_sample_vectors_match_brute_force(spark, tables):
    table = pq.read_table(f"{tables['sf0.01']}/embeddings.parquet").to_pydict()
    expected = compute_expected_clusters(dict(zip(table["vec_id"], table["embedding"])))
    assert (
        collect_by_id(queries.near_duplicate_vectors(spark, tables["sf0.01"]), "vec_id")
        == expected
    )


@pytest.mark.parametrize("block_rows", [30, 1024])
def test_large_cluster_near_threshold_with_exact_duplicates(spark, block_rows):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + rng.normal(scale=0.22, size=(200, 32))
    matrix = rng.permutation(
        [*cluster, *cluster[:20], *[cluster[0]] * 50, *rng.normal(size=(200, 32))]
    )
    vectors = {(i - 200) * 2**33: row for i, row in enumerate(matrix.tolist())}
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    result_df = find_near_duplicate_vectors(vectors_df, block_rows=block_rows)
    assert collect_by_id(result_df, "vec_id") == compute_expected_clusters(vectors)


def test_dense_cluster_is_counted_without_all_pairs_comparison(spark, monkeypatch):
    def spy_into_tiles(*args, into_tiles=embedding_dedup.into_tiles):
        tile_row_counts.append((tiles_df := into_tiles(*args)).count())
        return tiles_df

    tile_row_counts = []
    rng = np.random.default_rng(2)
    monkeypatch.setattr(embedding_dedup, "into_tiles", spy_into_tiles)
    noise = np.repeat([0.05, 0.3], [1000, 20])[:, None] * rng.normal(size=(1020, 32))
    vectors = dict(enumerate((rng.normal(size=32) + noise).tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    result_df = find_near_duplicate_vectors(
        vectors_df, hashing=SignHashing(3, 16), block_rows=25
    )
    assert collect_by_id(result_df, "vec_id") == compute_expected_clusters(vectors)
    # Pairing all 40 blocks would replicate each vector 40 times per hash table.
    assert sum(tile_row_counts) < 2.5 * 16 * len(vectors)


def test_handles_edge_case_vectors_and_ids_column_collisions_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vectors = [[1e-300, 0.0], [1e300, 0.0], [1e300, -0.0], [1.0, 0.0, 0.0]]
    rows = [
        *enumerate([*invalid_vectors, *valid_vectors]),
        (12, valid_vectors[0]),
        (None, valid_vectors[0]),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, "x") for row in rows], f"{SCHEMA}, n_links string"
    )
    expected = {vec_id: (vec_id, 0, vec_id, True) for vec_id in range(16)}
    expected |= {vec_id: (vec_id, 2, 12, vec_id == 12) for vec_id in (12, 13, 14)}
    assert collect_by_id(find_near_duplicate_vectors(vectors_df), "vec_id") == expected
    assert (
        collect_by_id(find_near_duplicate_vectors(vectors_df, block_rows=1), "vec_id")
        == expected
    )
    assert find_near_duplicate_vectors(vectors_df.limit(0)).collect() == []


@pytest.mark.parametrize("vectors", [10**3, 10**7])
def test_recall_at_threshold_holds_across_dataset_sizes(vectors):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(4000, 64, 2))).Q.transpose(2, 0, 1)
    neighbors = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    hashing = SignHashing.sized_for(vectors, 0.95, miss_probability=0.01)
    assert (hashing.buckets(base) == hashing.buckets(neighbors)).any(
        axis=1
    ).mean() > 0.985
