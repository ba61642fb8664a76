"""Text normalization transducers.

They are deterministic and unweighted, so composing them with an input yields a single path whose
output is the normalized text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm import ragged
from chartlake.llm.batches import slice_by_size
from chartlake.llm.pieces.vocabulary import WORD_BOUNDARY_MARKER


class CharacterMap:
    """Applies replacement rules by leftmost-longest match, leaving unmatched text unchanged.

    A model stores its rules, such as NFKC, as a double-array trie over bytes, followed by the
    replacements. The arc for a byte leads from a state's base to the state `base ^ byte`.
    """

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._bases = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._is_final = units & 0x100 > 0
        self._outputs = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._ends = np.flatnonzero(self._replacements == 0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged.from_binary(texts)
        starts, stops, outputs = self._matches(data, offsets)
        # Map each byte to a range in the concatenated data and replacements. Unmatched bytes map to
        # themselves.
        sources = np.arange(len(data))
        lengths = np.ones(len(data), np.int64)
        lengths[ragged.concat_ranges(starts, stops - starts)] = 0
        lengths[starts] = self._ends[np.searchsorted(self._ends, outputs)] - outputs
        sources[starts] = len(data) + outputs
        rewritten = np.concatenate([data, self._replacements])[
            ragged.concat_ranges(sources, lengths)
        ]
        return ragged.to_binary(rewritten, ragged.offsets_of(lengths)[offsets]).cast(
            texts.type
        )

    def _matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, stop and replacement offset of each match."""
        is_end = np.isin(np.arange(len(data) + 1), offsets)
        stops, outputs = np.zeros((2, len(data)), np.int64)
        source = np.flatnonzero((data & 0xC0) != 0x80)
        state, depth = np.zeros(len(source), np.int64), 0
        while len(source):
            byte, depth = data[source + depth], depth + 1
            state = self._bases[state] ^ byte
            has_arc = self._labels[state] == byte
            is_final = has_arc & self._is_final[state]
            stops[source[is_final]] = source[is_final] + depth
            outputs[source[is_final]] = self._outputs[self._bases[state[is_final]]]
            is_active = has_arc & ~is_end[source + depth]
            source = source[is_active]
            state = state[is_active]
        prev_stop = 0
        for start in np.flatnonzero(stops).tolist():
            if start < prev_stop:
                stops[start] = 0
            else:
                prev_stop = stops[start]
        starts = np.flatnonzero(stops)
        return starts, stops[starts], outputs[starts]


@dataclass(frozen=True)
class Normalizer:
    """Applies the optional character map, then normalizes whitespace.

    `squeezes_spaces` trims leading and trailing spaces and collapses repeated ones. `adds_prefix`
    prepends a space to non-empty text. A literal word boundary marker is treated as a space.
    """

    character_map: CharacterMap | None
    adds_prefix: bool
    squeezes_spaces: bool

    def __call__(self, texts: pa.Array) -> pa.Array:
        is_empty = pc.equal(texts, "")
        if self.character_map:
            texts = pa.concat_arrays(
                [self.character_map(texts[chunk]) for chunk in slice_by_size(texts)]
            )
        if self.squeezes_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        if self.adds_prefix:
            texts = pc.if_else(is_empty, texts, pc.utf8_replace_slice(texts, 0, 0, " "))
        return pc.utf8_rtrim(texts, " ") if self.squeezes_spaces else texts
