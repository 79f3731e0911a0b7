"""Test that packed sequences contain every token exactly once and respect all capacity limits."""

import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from fieldgauge.llm import queries
from fieldgauge.llm.packing import VectorBestFit, assemble_sequences, pack_documents
from fieldgauge.llm.tokenization import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
)


def compute_expected_chunks(texts, tokenizer, max_length):
    chunks = {}
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunks[doc_id, chunk_index, start] = token_ids[start : start + max_length]
    return chunks


def assert_packed(rows, expected_chunks, capacity):
    """Validate chunk contents, offsets and capacity limits, and return the sequence count."""
    assert sorted(tuple(row)[:5] for row in rows) == sorted(
        (
            *key,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for key, token_ids in expected_chunks.items()
    )
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert offsets == (0, *accumulate(lengths[:-1]))
        usage = (sum(lengths), len(lengths), sum(length**2 for length in lengths))
        assert all(used <= limit for used, limit in zip(usage, capacity))
    return len(sequences)


def test_sample_corpus_packing_is_near_optimal(spark, tables, tokenizer):
    expected_chunks = compute_expected_chunks(
        load_sample_texts(tables["sf0.01"]), tokenizer, 2048
    )
    rows = queries.packed_pieces(spark, tables["sf0.01"]).collect()
    min_sequences = math.ceil(sum(map(len, expected_chunks.values())) / 2048)
    assert (
        assert_packed(rows, expected_chunks, VectorBestFit().capacity)
        <= min_sequences * 1.005
    )


@pytest.mark.parametrize("score", ["dot", "norm"])
def test_respects_capacity_limits_across_pools(spark, vocabulary, tokenizer, score):
    rng = random.Random(0)
    texts = [generate_text(rng, int(rng.expovariate(0.2))) for _ in range(300)]
    texts = dict(enumerate([*texts, *EDGE_CASE_TEXTS, "a " * 39, "a " * 40]))
    packer = VectorBestFit(
        tokens=64, documents=4, attention=1600, score=score, weights=(1, 1, 1)
    )
    docs_df = create_documents_df(spark, texts)
    expected_chunks = compute_expected_chunks(texts, tokenizer, 40)

    packed_df = pack_documents(docs_df, Encoder(vocabulary), packer, pool_pieces=500)
    rows = packed_df.collect()
    assert_packed(rows, expected_chunks, packer.capacity)
    assert {tuple(row)[:3]: row.ids for row in rows} == expected_chunks
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows
    )
    repacked_df = pack_documents(
        docs_df.repartition(3), Encoder(vocabulary), packer, pool_pieces=500
    )
    assert sorted(repacked_df.collect()) == sorted(rows)


@pytest.mark.parametrize("score", ["dot", "norm"])
def test_weights_determine_best_fit_sequence(score):
    def get_last_assignment(weights):
        return VectorBestFit(20, 4, score=score, weights=weights).place([17, 8, 8, 2])[
            0
        ][-1]

    assert get_last_assignment((1, 0, 0)) == 0
    assert get_last_assignment((0, 1, 0)) == 1


def test_handles_duplicate_and_null_ids_column_conflicts_and_empty_input(
    spark, vocabulary
):
    rows = [(1, None, 9), (1, "a", 9), (1, "a", 9), (None, "a", 9)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, length int")
    packed_df = pack_documents(docs_df, Encoder(vocabulary))
    assert packed_df.select("doc_id", "length", "offset").collect() == [(1, 2, 0)]
    assert pack_documents(docs_df.limit(0), Encoder(vocabulary)).collect() == []
