"""Whitespace tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from chartlake.llm import ragged

# The odd integer nearest to 2**64 divided by the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace (0x09-0x0D, 0x20)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The whitespace-delimited words of each text, as `codes` into the batch's `vocabulary`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = ragged.from_binary(texts)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = ragged.to_binary(
            data[in_word], ragged.offsets_of(ends - starts)
        ).dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        return cls(codes, np.searchsorted(starts, offsets), words.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one unsigned value into each 64-bit hash state and return the new states."""
    state = (state ^ values) * _HASH_MULTIPLIER
    state ^= state >> np.uint64(32)
    return state


def ngram_hashes(symbols: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each symbol, truncated at the end of its list."""
    hashes = mix_hash(np.full(len(symbols), n, np.uint64) * _HASH_MULTIPLIER, symbols)
    lengths = np.diff(offsets)
    for step in range(1, n):
        tail_lengths = np.minimum(lengths, step)
        tail_indices = ragged.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
        tail_hashes = hashes[tail_indices]
        hashes[:-step] = mix_hash(hashes[:-step], symbols[step:])
        hashes[tail_indices] = tail_hashes
    return hashes
