"""Packing of tokenized documents into training sequences using best-fit vector bin packing."""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fieldgauge.llm.batches import slice_batches, sizes_to_offsets, concat_ranges
from fieldgauge.llm.rows import deduplicate_by_id, prefix_passthrough_columns
from fieldgauge.llm.tokenization import SLICE_BYTES, Encoder

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = "sequence_id long, offset long"


@dataclass(frozen=True)
class VectorBestFit:
    """A best-fit strategy that assigns chunks to sequences under three capacity limits.

    A chunk of n tokens consumes n ``tokens``, one of the ``documents`` and n squared of the
    ``attention`` budget, which defaults to the cost of one chunk filling the sequence. Each
    dimension is normalized by its capacity, and the feasible sequence with the lowest weighted
    score is chosen. The score is the dot product of the chunk's demand and the remaining capacity
    (``"dot"``), or the squared norm of the capacity left after placement (``"norm"``).
    """

    tokens: int = 2048
    documents: int = 128
    attention: int | None = None
    score: Literal["dot", "norm"] = "dot"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if min(self.capacity) < 1 or self.score not in ("dot", "norm"):
            raise ValueError(
                "capacities must be positive, and the score 'dot' or 'norm'"
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length, in tokens, that fits an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacity[2]))

    def place(self, lengths: list[int]) -> tuple[list[int], list[int]]:
        """Place chunks in the given order and return their sequence indices and offsets."""
        capacity = np.array(self.capacity)
        scale = np.array(self.weights) / capacity.astype(float) ** 2
        remaining = np.tile(capacity[:, None], len(lengths))
        num_sequences = 0
        sequences, offsets = [], []
        for length in lengths:
            demand = np.array([length, 1, length * length])
            feasible = np.flatnonzero(
                (remaining[:, :num_sequences] >= demand[:, None]).all(axis=0)
            )
            if not feasible.size:
                chosen = num_sequences
                num_sequences = num_sequences + 1
            elif self.score == "dot":
                chosen = feasible[
                    np.argmin(scale * demand @ remaining.take(feasible, axis=1))
                ]
            else:
                residual = remaining.take(feasible, axis=1) - demand[:, None].astype(
                    float
                )
                chosen = feasible[np.argmin(scale @ residual**2)]
            sequences.append(int(chosen))
            offsets.append(self.tokens - int(remaining[0, chosen]))
            remaining[:, chosen] -= demand
        return sequences, offsets


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    strategy: VectorBestFit = VectorBestFit(),
    eos_id: int = 0,
    with_ids: bool = True,
    pool_pieces: int = 16_384,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and bin-pack them into sequences.

    A document is split only if it is too long for a sequence, into full chunks and a remainder.
    Chunks are hash-partitioned into pools of up to roughly ``pool_pieces``. One task packs each
    pool, longest chunk first with ties broken by id. The result is independent of the input
    partitioning.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` within
    the document, ``length``, ``ids_crc32`` (over its ids as little-endian 32-bit integers), ``ids``
    (if ``with_ids`` is true), ``sequence_id`` and ``offset`` within the sequence. A null or empty
    text yields one chunk containing only ``eos_id``. Rows with a null id are dropped, and duplicate
    ids resolve to the greatest row. Other columns are ignored.
    """
    docs = deduplicate_by_id(
        prefix_passthrough_columns(docs).select("doc_id", "text"), "doc_id", "text"
    )
    num_docs, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    # Estimate one token per byte to size the pools without tokenizing twice.
    num_pools = max(
        1,
        math.ceil(
            (num_docs + (total_bytes or 0) / strategy.longest_piece) / pool_pieces
        ),
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=SLICE_BYTES):
            ids = encoder.encode(batch["text"])
            chunks = _split_into_chunks(
                batch["doc_id"], ids, eos_id, strategy.longest_piece
            )
            yield chunks if with_ids else chunks.drop_columns("ids")

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        chunks = pool.drop_columns("pool").sort_by(sort_keys)
        sequences, offsets = strategy.place(chunks["length"].to_pylist())
        sequence_ids = np.array(sequences) * num_pools + pool["pool"][0].as_py()
        placed = chunks.append_column("sequence_id", [sequence_ids])
        return placed.append_column("offset", [offsets])

    schema = _CHUNK_SCHEMA + (", ids array<int>" if with_ids else "")
    return (
        docs.mapInArrow(tokenize_and_split, schema)
        .withColumn("pool", pmod(xxhash64("doc_id", "piece"), lit(num_pools)))
        .repartition(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{schema}, {_PLACEMENT_SCHEMA}")
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return chunks.groupBy("sequence_id").agg(
        flatten(sorted_chunks["ids"]).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["length"].alias("lengths"),
    )


def _split_into_chunks(
    doc_ids: pa.Array, ids: pa.ListArray, eos_id: int, max_length: int
) -> pa.RecordBatch:
    sizes = ids.value_lengths().to_numpy().astype(np.int64)
    ids_with_eos = np.insert(ids.flatten().to_numpy(), np.cumsum(sizes), eos_id).astype(
        "<i4"
    )
    chunk_counts = sizes // max_length + 1
    row_indices = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    lengths = np.minimum(
        sizes[row_indices] + 1 - chunk_indices * max_length, max_length
    )
    offsets = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(chunk) for chunk in np.split(ids_with_eos, offsets[1:-1])
            ],
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids_with_eos),
        }
    )
