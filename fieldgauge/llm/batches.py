"""Vectorised helpers for Arrow batches: slicing, word splitting and hashing."""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of at most ``size`` bytes of ``column``, plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts((np.cumsum(sizes) - sizes) // size).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def to_batches(
    rows: Iterable[dict], schema: pa.Schema, size: int = 2**22
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of roughly ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(map(sys.getsizeof, row.values()))
        if buffered_bytes >= size:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lists_by_row(
    parts: list[tuple[np.ndarray, np.ndarray]], num_rows: int
) -> pa.ListArray:
    """Group ``(row indices, values)`` array pairs into ``num_rows`` integer lists, one per row."""
    empty = np.zeros(0, np.int32)
    row_indices, values = map(np.concatenate, zip((empty, empty), *parts))
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=num_rows))
    ordered_values = values[np.argsort(row_indices, kind="stable")]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), ordered_values.astype(np.int32)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every i."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` consecutive values."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        ngrams *= _GOLDEN_GAMMA
        ngrams += hashes[offset : offset + num_ngrams]
    return splitmix64_finalize(ngrams)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace. A null text has no words.

    Word i is ``data[starts[i]:ends[i]]``. Text t has ``counts[t]`` words starting at ``firsts[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = get_text_buffers(texts)
        is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(starts, text_offsets)
        return cls(data, starts, ends, word_offsets[:-1], np.diff(word_offsets))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per word. Short words are hashed in vectorised eight-byte steps."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = (sizes + (seed << 32)).astype(np.uint64) * _GOLDEN_GAMMA
        hashes = splitmix64_finalize(
            hashes ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)]
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[remaining.clip(max=8)]
            )
            hashes[pending] = splitmix64_finalize(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.stretch(index, index + 1), seed
            )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        window_counts = (self.counts - size + 1).clip(min=0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.firsts, window_counts
        )

    def stretch(self, start: int, end: int) -> bytes:
        """Return the bytes of words ``[start, end)``, including the whitespace between them."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes()
