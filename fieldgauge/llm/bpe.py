"""A byte-pair vocabulary with word-end marks: cutting text into words, and merging those."""

import heapq
import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from fieldgauge.llm.batches import get_text_buffers, lists_by_row, sizes_to_offsets

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin and Cyrillic letters and common punctuation. None compose under NFC, and their categories
# and lowercase mappings are stable across Unicode versions. U+0130 is excluded because it
# lowercases to two code points.
PLAIN_CHARACTERS = "!-~¡-įı-ɏЀ-ҁ‐-‧"
# Bytes that a byte-level vocabulary maps to themselves; the rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MAX_SHORT_WORD_LENGTH = 64


class Vocabulary:
    """A lowercasing, whitespace-dropping, byte-level BPE vocabulary from a ``tokenizer.json``.

    Other configurations are rejected because they cannot be encoded word by word in this way.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not lower-cased byte-level BPE with word-end marks"
            )
        model = config["model"]
        self._pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | self._special
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

        remapped = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        alphabet = [
            chr(0x100 + remapped.index(byte) if byte in remapped else byte)
            for byte in range(256)
        ]
        self._inner = np.array([token_to_id[char] for char in alphabet])
        self._final = np.array(
            [token_to_id[char + model["end_of_word_suffix"]] for char in alphabet]
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        )
        self._merged = np.array([token_to_id[left + right] for left, right in merges])

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each ASCII-whitespace-delimited chunk into normalised words and special tokens."""
        delimited = pc.replace_substring_regex(
            pc.utf8_lower(chunks), self._pattern, r"\0 "
        )
        special_patterns = [
            re.escape(token) for token in sorted(self._special, key=len, reverse=True)
        ]
        needs_fallback = pc.match_substring_regex(
            chunks, "|".join([f"[^{PLAIN_CHARACTERS}]", *special_patterns])
        )
        if needs_fallback.true_count:
            fallback = self._spaced_exactly(
                chunks.filter(needs_fallback).to_pylist(), special_patterns
            )
            delimited = pc.replace_with_mask(
                delimited, needs_fallback, pa.array(fallback, delimited.type)
            )
        return pc.split_pattern(pc.ascii_rtrim(delimited, " "), " ")

    def _spaced_exactly(
        self, chunks: list[str], special_patterns: list[str]
    ) -> list[str]:
        """Pre-tokenise with the tokenizers library, for text where Unicode tables could differ."""
        normalise = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        split = pre_tokenizers.Split(
            Regex(self._pattern), "removed", invert=True
        ).pre_tokenize_str
        special_regex = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")

        def delimit_words(part: str) -> str:
            words = (
                [part]
                if part in self._special
                else [w for w, _ in split(normalise(part))]
            )
            return "".join(f"{word} " for word in words)

        return [
            "".join(map(delimit_words, special_regex.split(chunk))) for chunk in chunks
        ]

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids by repeatedly merging its best-ranked pair, leftmost first.

        Merges for short words are vectorised over a single array.
        """
        data, offsets = get_text_buffers(words)
        sizes = np.diff(offsets)
        symbols = self._inner[data]
        last_positions = offsets[1:][sizes > 0] - 1
        symbols[last_positions] = self._final[data[last_positions]]

        special_index = pc.index_in(
            words, pa.array(list(self._special), words.type)
        ).fill_null(-1)
        special_index = special_index.to_numpy()
        special_ids = np.array(list(self._special.values()), np.int64)
        encoded = [
            (
                np.flatnonzero(special_index >= 0),
                special_ids[special_index[special_index >= 0]],
            )
        ]
        for row in np.flatnonzero(
            (special_index < 0) & (sizes > _MAX_SHORT_WORD_LENGTH)
        ):
            ids = self._merge_long(symbols[offsets[row] : offsets[row + 1]].tolist())
            encoded.append((np.full(len(ids), row), ids))

        is_short = (special_index < 0) & (sizes > 0) & (sizes <= _MAX_SHORT_WORD_LENGTH)
        rows = np.flatnonzero(is_short)
        symbols = symbols[np.repeat(is_short, sizes)]
        # End each word with a -1 sentinel, which never merges.
        symbols = np.insert(symbols, np.cumsum(sizes[rows]), -1)
        sizes = sizes[rows] + 1
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while rows.size:
            sort_keys = ranks << 32 | np.arange(len(ranks))
            best_keys = np.minimum.reduceat(sort_keys, sizes_to_offsets(sizes)[:-1])
            can_merge = best_keys >> 32 < len(self._merged)
            keep_mask = np.repeat(can_merge, sizes)
            finished = symbols[~keep_mask]
            encoded.append(
                (
                    np.repeat(rows[~can_merge], sizes[~can_merge] - 1),
                    finished[finished >= 0],
                )
            )

            positions = best_keys[can_merge] & 0xFFFFFFFF
            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions - 1] = self._ranks(
                symbols[positions - 1], symbols[positions]
            )
            ranks[positions] = self._ranks(symbols[positions], symbols[positions + 2])
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            rows = rows[can_merge]
            sizes = sizes[can_merge] - 1
        return lists_by_row(encoded, len(words))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self._merged), ranks)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one long word, using a heap of pairs over a linked list."""
        symbols = [*symbols, -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def pair_at(pos: int) -> int:
            return symbols[pos] << 32 | symbols[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (pair := pair_at(pos)) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if pair_at(pos) == pair:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        tokens = self._tokens.take(pa.array(flat_ids, mask=is_unknown))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), " "
        )


def _is_supported(config: dict) -> bool:
    match config:
        case {
            "normalizer": {"normalizers": steps},
            "pre_tokenizer": {
                "pretokenizers": [
                    {"type": "Split", "behavior": "Removed", "invert": True},
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {
                "type": "BPE",
                "dropout": None,
                "end_of_word_suffix": str(),
            } as model,
            "decoder": None,
        }:
            options = ("single_word", "lstrip", "rstrip", "normalized")
            tokens_are_literal = not any(
                t[option] for t in config["added_tokens"] for option in options
            )
            is_variant = model.get("ignore_merges") or model.get(
                "continuing_subword_prefix"
            )
            return steps == _NORMALIZERS and tokens_are_literal and not is_variant
    return False
