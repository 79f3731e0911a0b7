"""A minimal acyclic transducer from words to their token ids, laid out for memory mapping.

Each arc consumes one byte and emits zero or more ids. Ids are emitted as soon as they are common
to all words reachable through the arc, and states with identical arcs are merged, so words share
suffixes as well as prefixes. Each word ends with an end-of-word arc that emits its remaining ids.

The file is one array of little-endian 64-bit integers: the start state, the number of arcs, each
arc's key (state and label, ascending), each arc's target, the offsets of the arcs' outputs, and
the outputs.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from fieldgauge.llm.batches import (
    get_text_buffers,
    lists_by_row,
    sizes_to_offsets,
    concat_ranges,
)

# Bounds the recursion depth: compilation recurses once per byte of a word.
MAX_WORD_BYTES = 128

_WORD_END = 256
_NUM_LABELS = 257


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile (word, token ids) pairs into a serialized transducer.

    Words must be distinct and at most ``MAX_WORD_BYTES`` long.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(
        group: list[tuple[tuple, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, members in groupby(group, lambda entry: entry[0][depth]):
            subgroup = list(members)
            prefix = (
                subgroup[0][1]
                if len(subgroup) == 1
                else commonprefix([[*ids] for _, ids in subgroup])
            )
            target = (
                0
                if label == _WORD_END
                else build_state(subgroup, depth + 1, len(prefix))
            )
            arcs.append((label, target, tuple(prefix[num_emitted:])))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, _WORD_END), tuple(ids)) for word, ids in entries), 0, 0
    )
    keys, targets, sizes, outputs = [], [], [], []
    for arcs, state in states.items():
        for label, target, ids in arcs:
            keys.append(state * _NUM_LABELS + label)
            targets.append(target)
            sizes.append(len(ids))
            outputs.extend(ids)
    layout = [
        start,
        len(keys),
        *keys,
        *targets,
        *sizes_to_offsets(sizes).tolist(),
        *outputs,
    ]
    return np.array(layout, "<i8").tobytes()


class Lexicon:
    """A compiled transducer memory-mapped from a local file, with pages shared across processes."""

    def __init__(self, path: str) -> None:
        mapped = np.memmap(path, "<i8", mode="r")
        self._start, self.arcs = mapped[:2].tolist()
        sections = np.split(mapped[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1])
        self._keys, self._targets, self._offsets, self._outputs = map(
            np.asarray, sections
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon, and their token ids.

        The traversal is vectorized across words and consumes one byte per step.
        """
        data, offsets = get_text_buffers(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _WORD_END)
        is_known = np.zeros(len(words), bool)
        rows = np.arange(len(words) if self.arcs else 0)
        positions = offsets[rows] + rows
        states = np.full(len(rows), self._start)
        transitions = []
        while rows.size:
            search_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, search_keys).clip(max=self.arcs - 1)
            has_arc = self._keys[arcs] == search_keys
            transitions.append((rows, arcs))
            is_word_end = labels[positions] == _WORD_END
            is_known[rows[has_arc & is_word_end]] = True
            active = has_arc & ~is_word_end
            rows = rows[active]
            positions = positions[active] + 1
            states = self._targets[arcs[active]]

        emitted = []
        for rows, arcs in transitions:
            rows, arcs = rows[is_known[rows]], arcs[is_known[rows]]
            starts = self._offsets[arcs]
            sizes = self._offsets[arcs + 1] - starts
            emitted.append(
                (np.repeat(rows, sizes), self._outputs[concat_ranges(starts, sizes)])
            )
        return is_known, lists_by_row(emitted, len(words))
