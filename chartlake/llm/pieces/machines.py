"""Weighted finite-state machines (tropical semiring) that tokenize normalized text into pieces.

`Lexicon` segments the text into pieces, and `MergeGrammar` accepts only the piece sequences that
byte-pair encoding (BPE) can produce. Both represent the word boundary marker as a space.
"""

from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from chartlake.llm.ngrams import mix_hash

_NUM_CODE_POINTS = 0x110000
_PAIR_CACHE_SIZE = 1 << 22


class Arcs(NamedTuple):
    """Arcs of a lattice whose states are the positions between input characters."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray


class Lexicon:
    """Kleene closure of a trie: consumes a piece's characters, emits its id, and returns to the root.

    An out-of-vocabulary character has a fallback arc that emits `unknown_id`.
    """

    def __init__(self, ids: Mapping[str, int], unknown_id: int):
        states = {"": 0}
        for piece in ids:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
        # Arc n leads to state n + 1 and is keyed by its source state and character.
        arc_keys = [
            states[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
            for prefix in states
            if prefix
        ]
        self._arcs = pd.Index(arc_keys, dtype=np.int64)
        self._outputs = np.array([ids.get(prefix, -1) for prefix in states], np.int32)
        self._unknown_id = unknown_id

    def compose(self, code_points: np.ndarray, offsets: np.ndarray) -> Arcs:
        """Build the lattice of all segmentations by traversing the trie from every position."""
        is_end = np.zeros(len(code_points) + 1, bool)
        is_end[offsets] = True
        source = np.arange(len(code_points), dtype=np.int32)
        state = np.zeros(len(code_points), np.int64)
        arcs, depth = [], 0
        while len(source):
            state = (
                self._arcs.get_indexer(
                    state * _NUM_CODE_POINTS + code_points[source + depth]
                )
                + 1
            )
            piece_ids, depth = self._outputs[state], depth + 1
            if depth == 1:
                piece_ids[piece_ids < 0] = self._unknown_id
            starts = source[piece_ids >= 0]
            arcs.append((starts, starts + depth, piece_ids[piece_ids >= 0]))
            is_active = (state > 0) & ~is_end[source + depth]
            source = source[is_active]
            state = state[is_active]
        return Arcs(*map(np.concatenate, zip(*arcs)))


class MergeGrammar:
    """An acceptor whose state is the previous piece and whose arc weights are 0 or infinity.

    BPE merges greedily, so a shortest path over piece scores alone cannot reproduce it. However, a
    piece sequence is the BPE encoding if and only if every adjacent pair, encoded in isolation,
    yields that same pair (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). There is
    an arc for every pair of pieces, so arcs are computed lazily and stored in a fixed-size cache.
    Nothing merges with `unknown_id`, which is also the start state.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, unknown_id: int):
        self._spellings = {piece_id: piece for piece, piece_id in ids.items()} | {
            unknown_id: ""
        }
        self._scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        self._size = len(scores)
        self._remembered: np.ndarray | None = None

    def weights(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1)
        pairs = left_ids.astype(np.int64) * self._size + right_ids
        slots = mix_hash(pairs.view(np.uint64), np.uint64(0)).view(np.int64) & (
            _PAIR_CACHE_SIZE - 1
        )
        entries = self._remembered[slots]
        if (is_miss := entries >> 1 != pairs).any():
            new_pairs, inverse = np.unique(pairs[is_miss], return_inverse=True)
            allowed = [
                self._allows(*divmod(pair, self._size)) for pair in new_pairs.tolist()
            ]
            entries[is_miss] = self._remembered[slots[is_miss]] = (
                2 * new_pairs + allowed
            )[inverse]
        return np.where(entries & 1, 0.0, np.inf)

    def _allows(self, left_id: int, right_id: int) -> bool:
        expected = [
            piece
            for piece in (self._spellings[left_id], self._spellings[right_id])
            if piece
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                break
            i = merge_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == expected
