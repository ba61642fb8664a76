"""Plan the packing layout from a histogram of piece lengths.

Implements non-negative least squares histogram packing from Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Runtime and output size depend on the sequence length,
not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from chartlake.llm.packing import nnls

_MAX_COMBINATIONS = 2_000_000


class PackingStrategy(NamedTuple):
    """The piece counts by length for one sequence, and the number of sequences packed that way."""

    repeats: int
    contents: dict[int, int]

    @property
    def filled(self) -> int:
        return sum(length * count for length, count in self.contents.items())


class Slots(NamedTuple):
    """Positions for `pieces` pieces of one length, starting at `first_rank` within that length.

    The first piece starts at `position`, a token offset across all padded sequences. The others
    follow contiguously, advancing to the next sequence after every `per_sequence` pieces.
    """

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    position: int


def plan_layout(histogram: np.ndarray, depth: int, max_padding: int) -> list[Slots]:
    """Assign each piece a position. `histogram` counts pieces by length, up to a full sequence.

    Strategies that need more than `max_padding` padding tokens per sequence are discarded. Their
    pieces are concatenated instead, so they may cross a sequence boundary.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    strategies = [
        *fit_exact_strategies(remaining, depth),
        *fit_greedy_strategies(remaining),
    ]
    slots, placed, position = [], Counter(), 0
    for strategy in strategies:
        if window - strategy.filled > max_padding:
            continue
        offset = 0
        for length, count in strategy.contents.items():
            num_pieces = strategy.repeats * count
            slots.append(
                Slots(length, placed[length], num_pieces, count, position + offset)
            )
            placed[length] += num_pieces
            offset += length * count
        position += strategy.repeats * window
    for length in range(window, 0, -1):
        if num_pieces := int(histogram[length]) - placed[length]:
            slots.append(
                Slots(length, placed[length], num_pieces, num_pieces, position)
            )
            position += num_pieces * length
    return slots


def fit_exact_strategies(remaining: np.ndarray, depth: int) -> list[PackingStrategy]:
    """Find padding-free strategies and subtract their pieces from `remaining` in place.

    Repeat counts for all combinations of up to `depth` lengths are fitted to the histogram, then
    rounded and capped by the available pieces. Pieces that fill a whole sequence need no fitting.
    """
    window = len(remaining) - 1
    lengths = set(np.flatnonzero(remaining[:window]).tolist())
    candidates = list(
        islice(_combinations(lengths, window, depth, window), _MAX_COMBINATIONS + 1)
    )
    if len(candidates) > _MAX_COMBINATIONS:
        raise ValueError(
            f"a depth of {depth} gives too many combinations for {window} tokens"
        )
    repeats = nnls.solve(
        np.array(candidates, int).reshape(-1, depth), remaining[:window]
    )
    strategies = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        contents = Counter(filter(None, candidates[index]))
        available = min(
            int(remaining[length]) // count for length, count in contents.items()
        )
        if num_sequences := min(round(repeats[index]), available):
            strategies.append(PackingStrategy(num_sequences, dict(contents)))
            remaining[list(contents)] -= num_sequences * np.array(
                list(contents.values())
            )
    return strategies


def _combinations(
    lengths: set[int], total: int, depth: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield the non-increasing tuples of `lengths` that sum to `total`, zero-padded to `depth`."""
    for first in range(min(total, max_length), (total - 1) // depth, -1):
        if first not in lengths:
            continue
        if first == total:
            yield (first, *[0] * (depth - 1))
        else:
            for rest in _combinations(lengths, total - first, depth - 1, first):
                yield (first, *rest)


def fit_greedy_strategies(remaining: np.ndarray) -> list[PackingStrategy]:
    """Pack by best-fit decreasing, handling equal-length pieces and identical sequences in bulk."""
    window = len(remaining) - 1
    by_space = defaultdict(list, {window: [PackingStrategy(int(remaining.sum()), {})]})
    for length in range(window, 0, -1):
        num_pieces = int(remaining[length])
        while num_pieces:
            space = next(
                space for space in range(length, window + 1) if by_space[space]
            )
            repeats, contents = by_space[space].pop()
            per_sequence = min(space // length, num_pieces)
            num_sequences = min(repeats, num_pieces // per_sequence)
            updated = {**contents, length: contents.get(length, 0) + per_sequence}
            by_space[space - per_sequence * length].append(
                PackingStrategy(num_sequences, updated)
            )
            if num_sequences < repeats:
                by_space[space].append(
                    PackingStrategy(repeats - num_sequences, contents)
                )
            num_pieces -= num_sequences * per_sequence
    return [strategy for space in range(window) for strategy in by_space[space]]
