"""Cache token ids per distinct word. Most words in a corpus repeat, so this saves most work."""

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chartlake.llm import ragged

# Each lookup scans the whole cache, so amortize the cost over this many bytes of text.
SLICE_BYTES = 4 << 20

_MAX_WORDS = 600_000
_MAX_BYTES = 32 << 20


class WordCache:
    """Splits texts into words and calls `encode` only for cache misses.

    `encode` maps an Arrow binary array of UTF-8 words to one of packed token ids. `find_boundaries`
    takes UTF-8 bytes and returns, for every byte but the first, whether splitting before it leaves
    the token ids unchanged. It may look ahead one byte, since texts are never split before their
    last byte. When the cache is full, the least frequently used half is evicted.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.Array],
        find_boundaries: Callable[[np.ndarray], np.ndarray],
    ):
        self._encode = encode
        self._separable = find_boundaries
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged.from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable(data)
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        cache_indices = self._learn(ragged.to_binary(data, boundaries))
        ids, word_offsets = ragged.from_binary(self._ids.take(cache_indices))
        self._forget_rare_words()
        pa.default_memory_pool().release_unused()
        return ragged.to_binary(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Add any new words to the cache and return each word's cache index."""
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        cache_indices = dict_array.indices.to_numpy()[n_cached:]
        frequencies = np.bincount(cache_indices, minlength=len(dict_array.dictionary))
        frequencies[:n_cached] += self._uses
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary[n_cached:])]
        )
        self._words, self._ids, self._uses = dict_array.dictionary, ids, frequencies
        return cache_indices

    def _forget_rare_words(self) -> None:
        while len(self._words) > _MAX_WORDS or self._words.nbytes > _MAX_BYTES:
            top_indices = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._ids = self._words.take(top_indices), self._ids.take(
                top_indices
            )
            self._uses = self._uses[top_indices]


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a uint16."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def build_byte_pair_mask(texts: Iterable[str]) -> np.ndarray:
    """Return a boolean mask of the `byte_pairs` values that occur in any of the texts."""
    mask = np.zeros((256, 256), bool)
    for first, second in {pair for text in texts for pair in pairwise(text.encode())}:
        mask[first, second] = True
    return mask.ravel()
