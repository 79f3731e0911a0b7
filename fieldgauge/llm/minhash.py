"""Shingle sets, b-bit MinHash signatures, and multi-index hashing over the signatures."""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, posexplode, xxhash64

from fieldgauge.llm.batches import (
    Words,
    ngram_hashes,
    sizes_to_offsets,
    splitmix64_finalize,
)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``size`` words as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than ``size`` words yields one shingle,
    and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, size)
    sets = []
    for start, count in zip(words.firsts.tolist(), words.counts.tolist()):
        if count >= size:
            shingles = np.sort(ngrams[start : start + count - size + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            text_hash = xxhash.xxh3_64_intdigest(
                hashes[start : start + count].tobytes()
            )
            sets.append(np.array([text_hash] if count else [], np.uint64))
    return sets


@dataclass(frozen=True)
class HammingIndex:
    """An index over signatures of ``chunks * chunk_symbols`` MinHash values of ``bits`` bits each.

    Two signatures within Hamming distance ``radius`` have at least one chunk that differs in at
    most ``chunk_errors`` symbols. Each chunk is indexed once for every way of masking that many
    symbols, so all such pairs are guaranteed to share a key. Most pairs slightly beyond the radius
    also share one; ``miss_probability`` accounts for both cases.
    """

    chunks: int = 16
    chunk_symbols: int = 8
    bits: int = 8
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError("an index needs a chunk, with fewer errors than symbols")
        if not 1 <= self.bits <= min(8, 64 // self.chunk_symbols):
            raise ValueError("a symbol has 1 to 8 bits, and a chunk at most 64")

    @property
    def radius(self) -> int:
        """The Hamming distance, in symbols, up to which every pair is found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no key."""
        return (
            self._tail(self.chunk_symbols, self.chunk_errors, similarity) ** self.chunks
        )

    def plausible_distance(self, similarity: float) -> int:
        """Return a Hamming distance cutoff of at least ``radius``.

        A pair with this Jaccard similarity exceeds the cutoff with probability below 1e-9.
        """
        length = self.chunks * self.chunk_symbols
        distances = range(self.radius, length + 1)
        return next(d for d in distances if self._tail(length, d, similarity) < 1e-9)

    def _tail(self, num_symbols: int, max_errors: int, similarity: float) -> float:
        p = (1 - similarity) * (1 - 2**-self.bits)
        error_counts = range(max_errors + 1, num_symbols + 1)
        return sum(
            math.comb(num_symbols, k) * p**k * (1 - p) ** (num_symbols - k)
            for k in error_counts
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's signature as a row of packed 64-bit chunks. Empty sets yield zeros."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        shingles = np.concatenate(sets).astype(np.uint32) | 1
        length = self.chunks * self.chunk_symbols
        factors = (
            splitmix64_finalize(np.arange(1, length + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minima = np.array(
            [np.minimum.reduceat(shingles * factor, starts) for factor in factors]
        )
        symbols = splitmix64_finalize(minima.T.astype(np.uint64)) >> (64 - self.bits)
        packed = np.zeros((len(sets), self.chunks), np.uint64)
        shifted = symbols.reshape(-1, self.chunks, self.chunk_symbols) << self._shifts()
        packed[sizes > 0] = shifted.sum(axis=2)
        return packed.view(np.int64)

    def symbols(self, chunks: np.ndarray) -> np.ndarray:
        """Unpack each signature into a row of symbols."""
        unpacked = chunks.view(np.uint64).reshape(-1, 1) >> self._shifts() & (
            2**self.bits - 1
        )
        return unpacked.astype(np.uint8).reshape(-1, self.chunks * self.chunk_symbols)

    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols, dtype=np.uint64) * self.bits

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Return every index ``key`` for the ``signature`` of each ``doc_id``."""
        return self.chunk_keys(_explode_chunks(signatures))

    def chunk_keys(self, chunks: DataFrame) -> DataFrame:
        """Return the index keys for chunks given as ``doc_id``, ``number`` and ``chunk``."""
        error_masks = [
            sum(fields) for fields in combinations(self._fields(), self.chunk_errors)
        ]
        return _build_index_entries(chunks, ~np.array(error_masks, np.uint64)).select(
            "key", "doc_id"
        )

    def pieces(self, signatures: DataFrame) -> DataFrame:
        """Split each chunk into pieces with a ``mask`` and ``key``, far fewer rows than ``keys``.

        A chunk has ``chunk_errors + 1`` pieces, so chunks that share an index key share a piece.
        """
        num_pieces = self.chunk_errors + 1
        masks = [sum(self._fields()[piece::num_pieces]) for piece in range(num_pieces)]
        return _build_index_entries(
            _explode_chunks(signatures), np.array(masks, np.uint64)
        )

    def _fields(self) -> list[int]:
        return [(2**self.bits - 1) << shift for shift in self._shifts().tolist()]


def chunk_index_key() -> Column:
    """Hash a chunk's ``number``, ``mask`` and masked ``chunk`` value into an index key."""
    return xxhash64("number", "mask", col("chunk").bitwiseAND(col("mask")))


def _explode_chunks(signatures: DataFrame) -> DataFrame:
    return signatures.select("doc_id", posexplode("signature").alias("number", "chunk"))


def _build_index_entries(chunks: DataFrame, masks: np.ndarray) -> DataFrame:
    """Return one row per chunk and mask, with a ``key`` hashed from the symbols the mask selects."""
    mask_array = array(
        *(lit(mask).cast("long") for mask in masks.view(np.int64).tolist())
    )
    return chunks.withColumn("mask", explode(mask_array)).withColumn(
        "key", chunk_index_key()
    )
