"""Convert texts to sets of word shingles and compute their pairwise overlaps."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm import ragged
from chartlake.llm.ngrams import Words, ngram_hashes

# Shingles shared by more than this fraction of pairs are cheaper to count by matrix multiplication.
_DENSITY_THRESHOLD = 1 / 500
_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the Jaccard similarity threshold (`min_percent`) and shingle length (`words`)."""

    min_percent: int = 80
    words: int = 5

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.words < 1:
            raise ValueError(
                "a similarity needs a percentage from 1 to 100, and a word or more"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return 1 - self.min_percent / 100

    def reached(self, intersection_size, union_size):
        """Check whether the overlap meets the threshold. Accepts integers, arrays or columns."""
        return 100 * intersection_size >= self.min_percent * union_size


def compute_shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles, after ASCII lowercasing.

    A text shorter than `words_per_shingle` becomes a single shingle; a text without words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = ngram_hashes(words.hashes(), words.offsets, words_per_shingle).view(
        np.int64
    )
    sets = []
    for text_hashes in np.split(hashes, words.offsets[1:-1]):
        shingles = np.sort(
            text_hashes[: max(len(text_hashes) - words_per_shingle + 1, 1)]
        )
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return sets


@dataclass(frozen=True)
class Sets:
    """In-memory shingle sets and their ids."""

    ids: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, members: pa.Table) -> "Sets":
        """Build sets from a table's `set_id` and binary `shingles` columns."""
        shingles = members["shingles"].cast(pa.large_binary()).combine_chunks()
        return cls(
            members["set_id"].to_numpy(), *ragged.from_binary(shingles, np.int64)
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, index: slice | np.ndarray) -> "Sets":
        sizes = self.sizes[index]
        shingles = self.shingles[ragged.concat_ranges(self.offsets[:-1][index], sizes)]
        return Sets(self.ids[index], shingles, ragged.offsets_of(sizes))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def overlaps(left: Sets, right: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of pairwise intersection and union sizes, with one row per set in `left`."""
    encoded = pa.array(
        np.concatenate([left.shingles, right.shingles])
    ).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left.shingles)])
    inverted_indexes = [
        _Holders.of(*side, len(encoded.dictionary))
        for side in zip((left, right), codes)
    ]
    pair_counts = inverted_indexes[0].counts * inverted_indexes[1].counts
    is_dense = pair_counts > _DENSITY_THRESHOLD * len(left) * len(right)

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    dense_codes = np.flatnonzero(is_dense)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // max(len(left), len(right), 1))
    for start in range(0, len(dense_codes), batch_size):
        left_matrix, right_matrix = (
            side.matrix(dense_codes[start : start + batch_size])
            for side in inverted_indexes
        )
        intersection_sizes += (left_matrix.T @ right_matrix).astype(np.int64)
    for rows, columns in _iter_pairs_sharing_shingles(
        np.flatnonzero(pair_counts * ~is_dense), *inverted_indexes
    ):
        np.add.at(intersection_sizes.ravel(), rows * len(right) + columns, 1)
    return (
        intersection_sizes,
        np.add.outer(left.sizes, right.sizes) - intersection_sizes,
    )


@dataclass(frozen=True)
class _Holders:
    """An inverted index mapping each shingle to the positions of the sets that contain it."""

    total: int
    sets: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, sets: Sets, codes: np.ndarray, vocabulary_size: int) -> "_Holders":
        counts = np.bincount(codes, minlength=vocabulary_size)
        postings = ragged.parent_indices(sets.offsets)[np.argsort(codes)]
        return cls(len(sets), postings, ragged.offsets_of(counts)[:-1], counts)

    def holding(self, codes: np.ndarray) -> np.ndarray:
        return self.sets[ragged.concat_ranges(self.starts[codes], self.counts[codes])]

    def matrix(self, codes: np.ndarray) -> np.ndarray:
        incidence = np.zeros((len(codes), self.total), np.float32)
        incidence[
            np.arange(len(codes)).repeat(self.counts[codes]), self.holding(codes)
        ] = 1
        return incidence


def _iter_pairs_sharing_shingles(
    codes: np.ndarray, left: _Holders, right: _Holders
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pair_offsets = ragged.offsets_of(left.counts[codes] * right.counts[codes])
    for batch in ragged.bounded_slices(pair_offsets, _MAX_CELLS_PER_BATCH):
        repeated_codes = codes[batch].repeat(left.counts[codes[batch]])
        rows = left.holding(codes[batch]).repeat(right.counts[repeated_codes])
        yield rows, right.holding(repeated_codes)
