"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
import string
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from fieldgauge.llm import near_dedup, queries
from fieldgauge.llm.components import EDGE_SCHEMA, connected_components
from fieldgauge.llm.minhash import HammingIndex
from fieldgauge.llm.near_dedup import find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    create_documents_df,
    generate_text,
    load_sample_texts,
    find_connected_components,
    words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Low enough that some test tables are broadcast and others are not.
LOW_BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


def signatures(spark, num_rows, seed_sql):
    """Generate random signatures where ids with the same ``seed_sql`` value share chunk ``n``."""
    signature_sql = (
        f"transform(sequence(0, 15), n -> xxhash64(n, {seed_sql})) AS signature"
    )
    return spark.range(0, num_rows, 1, 2).selectExpr("id AS doc_id", signature_sql)


def compute_expected_clusters(texts, threshold_percent):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(text and text.translate(ASCII_LOWERCASE_MAP))
        starts = range(max(len(tokens) - 4, 1) if tokens else 0)
        shingles[doc_id] = {" ".join(tokens[start : start + 5]) for start in starts}

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= threshold_percent * (
            len(a) + len(b) - overlap
        )

    edges = (
        pair
        for pair in combinations(shingles, 2)
        if is_similar(shingles[pair[0]], shingles[pair[1]])
    )
    roots = find_connected_components(shingles, edges)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def test_sample_corpus_matches_reference(spark, tables):
    expected = compute_expected_clusters(load_sample_texts(tables["sf0.01"]), 85)
    assert (
        collect_by_id(queries.near_duplicate_documents(spark, tables["sf0.01"]))
        == expected
    )
    assert not all(is_kept for *_, is_kept in expected.values())


@pytest.mark.parametrize("block_bytes", [12_000, 2**21])
def test_large_sparse_cluster_chain_and_edge_cases_match_reference(spark, block_bytes):
    rng = random.Random(0)
    original = generate_text(rng, 150)
    chain = [generate_text(rng, 100)]
    long_text = generate_text(rng, 100_000)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [apply_random_edits(rng, original, rng.randrange(1, 6)) for _ in range(150)]
    texts += [
        *chain,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    # Exactly at the similarity threshold: 8 of 10 shingles are shared.
    texts += ["a b c d e f g h i j k l m n", "a b c d e f g h i j k l"]
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -20))
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), block_bytes=block_bytes
    )
    assert collect_by_id(result_df) == compute_expected_clusters(texts, 80)


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(4, 16, bits=2, chunk_errors=2)]
)
def test_signatures_within_radius_always_share_a_key(spark, index):
    rng = np.random.default_rng(0)
    rows = []
    for pair_id in range(60):
        # Worst case: all chunks but one exceed the error limit by one. For odd pair ids, all do.
        errors = np.full(index.chunks, index.chunk_errors + 1)
        errors[rng.integers(index.chunks)] -= 1 - pair_id % 2
        flip_masks = [
            sum(
                1 << int(pos) * index.bits
                for pos in rng.permutation(index.chunk_symbols)[:count]
            )
            for count in errors
        ]
        signature = rng.integers(0, 2**31, index.chunks)
        assert (
            index.symbols(signature) != index.symbols(signature ^ flip_masks)
        ).sum() == index.radius + pair_id % 2
        rows += [
            (pair_id, signature.tolist()),
            (pair_id, (signature ^ flip_masks).tolist()),
        ]
    keys_df = index.keys(
        spark.createDataFrame(rows, "doc_id long, signature array<long>")
    )
    shared_keys_df = keys_df.groupBy("doc_id", "key").count().filter("count > 1")
    assert {row.doc_id for row in shared_keys_df.collect()} == set(range(0, 60, 2))


def test_signature_distances_are_binomial():
    rng = np.random.default_rng(1)
    index = HammingIndex()
    hashes = rng.integers(0, 2**64, (2000, 100), np.uint64)
    left, right = (
        index.symbols(index.signatures(list(s)))
        for s in (hashes[:, :90], hashes[:, 10:])
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(128 * 0.2 * 0.8, rel=0.15)
    assert index.miss_probability(0.8) < 2e-5 and index.miss_probability(0.85) < 1e-7


def test_connected_components_merges_long_chains_across_tasks(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-500, 500), 600)
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *((nodes[301], node) for node in nodes[301:]),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=100
    )
    expected = find_connected_components(nodes, edges)
    assert sorted(result_df.collect()) == sorted(
        p for p in expected.items() if p[0] != p[1]
    )


def test_handles_duplicate_and_null_ids_column_conflicts_and_empty_input(spark):
    rows = [(1, "a b", 0), (1, "a b", 0), (2, "A", 0), (2, "a B", 0), (None, "a b", 0)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    assert collect_by_id(find_near_duplicates(docs_df)) == {
        1: (1, 1, 1, True),
        2: (2, 1, 1, False),
    }
    assert find_near_duplicates(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_large_index_prunes_most_keys_but_keeps_all_shared_keys(
    spark, monkeypatch, errors
):
    def filter_shared_keys(key_rows):
        key_counts = Counter(key for key, _ in key_rows)
        return sorted(row for row in key_rows if key_counts[row.key] > 1)

    monkeypatch.setattr(near_dedup, "_SIGNATURES_PER_TASK", 100)
    index = HammingIndex(chunk_errors=errors)
    symbols = np.random.default_rng(2).integers(
        0, 256, (200, index.chunks, 8), np.uint8
    )
    for pair_id, positions in enumerate(combinations(range(8), errors)):
        symbols[100 + pair_id, pair_id % 16] = symbols[pair_id, pair_id % 16] ^ np.isin(
            range(8), positions
        )
    rows = list(enumerate(symbols.view(np.int64).reshape(200, -1).tolist()))
    signatures_df = spark.createDataFrame(rows, "doc_id long, signature array<long>")
    all_keys = index.keys(signatures_df).collect()
    candidate_keys = near_dedup._find_candidate_keys(signatures_df, index).collect()
    assert filter_shared_keys(candidate_keys) == filter_shared_keys(all_keys) != []
    assert len(candidate_keys) < len(all_keys) / 20


def test_multi_task_index_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_SIGNATURES_PER_TASK", 10)
    rng = random.Random(3)
    originals = [generate_text(rng, 150) for _ in range(25)]
    texts = dict(
        enumerate(
            [
                *originals,
                *(apply_random_edits(rng, t, 1) for t in originals),
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )
    rows = [*texts.items(), *texts.items(), (None, originals[0]), (None, None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    assert collect_by_id(find_near_duplicates(docs_df)) == compute_expected_clusters(
        texts, 80
    )
