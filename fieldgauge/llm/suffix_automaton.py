"""Word-level suffix automaton over a shard of passages."""

import pickle
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import zstandard

# An automaton of n symbols has under 2n states of 20 bytes and under 3n transitions of 8 bytes.
MAX_BYTES_PER_SYMBOL = 64

_SEPARATOR = 0


def _position_key(doc_ids: Sequence[int], doc_id: int, start: int) -> int:
    """Return an integer sort key ordering any corpus position relative to a shard's positions."""
    return (bisect_left(doc_ids, doc_id) + bisect_right(doc_ids, doc_id) << 32) + start


def compile_automaton(passages: Iterable[tuple[int, int, bytes]]) -> bytes:
    """Build and serialize an automaton from (doc_id, starting word offset, text) passages.

    Passages are added in corpus order, so each state can record where its first occurrence ends.
    """
    passages = sorted(passages)
    doc_ids = sorted({doc_id for doc_id, _, _ in passages})
    symbols = {b"": _SEPARATOR}
    transitions = [{}]
    link = [-1]
    length = [0]
    first_end = [0]
    last = 0
    for doc_id, start, text in passages:
        for pos, word in enumerate(
            [*text.split(), b""], _position_key(doc_ids, doc_id, start)
        ):
            symbol = symbols.setdefault(word, len(symbols))
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            first_end.append(pos)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            first_end.append(first_end[target])
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = link[state]

    fanout = map(len, transitions)
    labels = chain.from_iterable(transitions)
    targets = chain.from_iterable(map(dict.values, transitions))
    tables = [
        np.fromiter(column, np.int32)
        for column in (fanout, labels, targets, link, length)
    ]
    payload = (doc_ids, b" ".join(symbols), np.array(first_end, np.int64), *tables)
    return zstandard.compress(pickle.dumps(payload), 1)


class SuffixAutomaton:
    """The output of ``compile_automaton``, deserialized for matching."""

    def __init__(self, serialized: bytes) -> None:
        payload = pickle.loads(zstandard.decompress(serialized))
        self._doc_ids, words, first_end, fanout, labels, targets, link, length = payload
        n_states = len(fanout)
        # Transitions are keyed by ``symbol * n_states + state``.
        self._keys = {
            word: symbol * n_states for symbol, word in enumerate(words.split(b" "))
        }
        keys = labels.astype(np.int64) * n_states + np.repeat(
            np.arange(n_states), fanout
        )
        self._moves = dict(zip(keys.tolist(), targets.tolist()))
        self._link = link.tolist()
        self._length = length.tolist()
        self._first_end = first_end.tolist()

    def matching_statistics(
        self, doc_id: int, start: int, words: Sequence[bytes]
    ) -> list[int]:
        """Return the length, in words, of the longest match ending at each word.

        Only occurrences in this shard at an earlier corpus position count as matches.
        """
        get_transition = self._moves.get
        link = self._link
        length = self._length
        first_end = self._first_end
        state = match_length = 0
        match_lengths = []
        keys = map(self._keys.get, words)
        for pos, key in enumerate(keys, _position_key(self._doc_ids, doc_id, start)):
            while key is not None and state >= 0:
                target = get_transition(key + state)
                if target and first_end[target] < pos:
                    state, match_length = target, match_length + 1
                    break
                state = link[state]
                match_length = length[state]
            else:
                state = match_length = 0
            match_lengths.append(match_length)
        return match_lengths
