"""A SentencePiece model as a single transducer: normalizer, lexicon, grammar and byte fallback."""

import re

import numpy as np
import pyarrow as pa

from chartlake.llm import ragged
from chartlake.llm.batches import slice_by_size
from chartlake.llm.pieces.lattice import shortest_path
from chartlake.llm.pieces.machines import Arcs, Lexicon, MergeGrammar
from chartlake.llm.pieces.normalizer import CharacterMap, Normalizer
from chartlake.llm.pieces.vocabulary import Vocabulary
from chartlake.llm.word_cache import WordCache, byte_pairs, build_byte_pair_mask

# SentencePiece scores an unknown character this much below its least likely piece.
_UNKNOWN_PENALTY = 10
_BYTES_PER_LATTICE = 1 << 17
_UNDECODABLE = re.compile("[\udc80-\udcff]")


class PieceTransducer:
    """A tokenizer that reproduces SentencePiece encodings for a unigram or BPE vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        scores = vocabulary.scores
        unknown_id = vocabulary.unknown_id
        self._unknown_id = unknown_id
        self._byte_ids = vocabulary.byte_ids
        char_map = (
            CharacterMap(vocabulary.character_map) if vocabulary.character_map else None
        )
        self._normalizer = Normalizer(
            char_map, vocabulary.adds_prefix, vocabulary.squeezes_spaces
        )
        self._lexicon = Lexicon(ids, unknown_id)
        self._weights = -scores
        self._weights[unknown_id] = _UNKNOWN_PENALTY - scores[list(ids.values())].min()
        self._grammar = (
            MergeGrammar(ids, scores, unknown_id) if vocabulary.is_byte_pair else None
        )
        # Split between characters that are never adjacent in a piece, since no arc spans them.
        separable = ~build_byte_pair_mask(ids) & ((np.arange(2**16) & 0xC0) != 0x80)
        self._transduce = WordCache(
            self._best_pieces, lambda data: separable[byte_pairs(data)]
        )
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        self._starts_word = vocabulary.starts_word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the start offset of each text.

        Without byte fallback, consecutive out-of-vocabulary characters become one unknown piece.
        """
        ids, offsets = ragged.from_binary(
            self._transduce(self._normalizer(texts)), np.int32
        )
        if len(self._byte_ids):
            return ids, offsets
        is_unknown = ids == self._unknown_id
        keep_mask = ~(
            is_unknown & np.roll(is_unknown, 1) & (ragged.local_indices(offsets) > 0)
        )
        return ids[keep_mask], ragged.offsets_of(keep_mask)[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids to text. Out-of-range ids decode as the unknown piece."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, piece_offsets = ragged.from_binary(self._surfaces.take(ids))
        texts = []
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            utf8 = data[piece_offsets[start] : piece_offsets[stop]].tobytes()
            texts.append(_decode_utf8(utf8[self._prefix_length(ids[start:stop]) :]))
        return texts

    def _prefix_length(self, ids: np.ndarray) -> int:
        """Count the leading spaces of a decoded text that were added by the normalizer."""
        num_spaces = 0
        collapse_spaces = self._normalizer.squeezes_spaces
        for piece_id in ids if self._normalizer.adds_prefix or collapse_spaces else ():
            surface = self._surfaces[piece_id].as_py()
            num_spaces += int(self._starts_word[piece_id])
            if surface and not (
                collapse_spaces and self._starts_word[piece_id] and surface == b" "
            ):
                break
        return num_spaces

    def _best_pieces(self, inputs: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.large_binary())]
        for chunk in slice_by_size(inputs, _BYTES_PER_LATTICE):
            encoded.append(ragged.to_binary(*self._best_path(inputs[chunk])))
        return pa.concat_arrays(encoded)

    def _best_path(self, inputs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, offsets = ragged.code_points(inputs)
        if not len(code_points):
            return np.zeros(0, np.int32), offsets
        lattice = self._lexicon.compose(code_points, offsets)
        path = shortest_path(lattice, self._weights, self._grammar, self._unknown_id)
        ids, arc_offsets = self._fall_back(path, code_points)
        return ids, arc_offsets[np.searchsorted(path.source, offsets)]

    def _fall_back(
        self, path: Arcs, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and per-arc offsets, applying byte fallback to unknown characters if enabled."""
        needs_fallback = (path.piece == self._unknown_id) & bool(len(self._byte_ids))
        utf8_chars = [
            chr(cp).encode() for cp in code_points[path.source[needs_fallback]].tolist()
        ]
        ids_per_arc = np.ones(len(needs_fallback), int)
        ids_per_arc[needs_fallback] = list(map(len, utf8_chars))
        ids = path.piece.repeat(ids_per_arc)
        ids[needs_fallback.repeat(ids_per_arc)] = self._byte_ids[
            np.frombuffer(b"".join(utf8_chars), np.uint8)
        ]
        return ids, ragged.offsets_of(ids_per_arc)


def _decode_utf8(utf8: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return utf8.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE.sub(
            "\N{REPLACEMENT CHARACTER}", utf8.decode(errors="surrogateescape")
        )
