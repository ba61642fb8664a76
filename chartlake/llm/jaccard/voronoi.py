"""Divide a region among pivots, and join one that fits in memory.

Each set belongs to the cell of its nearest pivot. If it lies within the radius r of a set from the
cell of another pivot, the triangle inequality says that this pivot is at most 2r farther from it
than its own. Sets within that window are copied into the other cell, so every link lies within a
cell. One direction suffices: a set is only copied to cells with higher numbers.

See Jacox and Samet, "Metric Space Similarity Joins" (2008), and Sarma et al., "ClusterJoin" (2014).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chartlake.llm.jaccard.shingles import Sets, Similarity, overlaps
from chartlake.operators.components import local_connected_components

# Distances are rounded, so windows are made this much wider.
_SLACK = 1e-9
_MAX_REMAINING_WORK = 0.75


class PivotPartitioning(NamedTuple):
    """Sets measured against pivots.

    `links` are theirs with the pivots, as two rows of ids. `cells` marks for each set its own cell
    and those in whose windows it lies. The sets that are `settled` are all connected by now.
    """

    links: np.ndarray
    cells: np.ndarray
    settled: np.ndarray


@dataclass(frozen=True)
class RegionJoin:
    """The settings of a join.

    With `spanning`, the result need not be the links themselves, but only pairs that connect the
    same sets. A group of near copies then costs one comparison of each with the pivots, and not one
    for every two of them.
    """

    similarity: Similarity
    spanning: bool
    pivots: int = 8

    def divide(self, sets: Sets, pivots: Sets) -> PivotPartitioning:
        """A pivot in the window of an earlier one gets no cell: it would hold the same sets."""
        window = 2 * self.similarity.radius + _SLACK
        pivots_linked, pivots_apart = self._measure(pivots, pivots)
        linked, distance = self._measure(sets, pivots)
        distance = distance[:, ~np.tril(pivots_apart <= window, -1).any(axis=1)]
        in_window = distance - distance.min(axis=1, keepdims=True) <= window
        cells = in_window & (
            np.arange(distance.shape[1]) >= distance.argmin(axis=1, keepdims=True)
        )
        with_first = (
            local_connected_components(len(pivots), np.array(pivots_linked.nonzero()))
            == 0
        )
        settled = linked[:, with_first].any(axis=1) & self.spanning
        return PivotPartitioning(self._as_ids(linked, sets, pivots), cells, settled)

    def compare(self, left: Sets, right: Sets) -> np.ndarray:
        """The links between two blocks of sets, as two rows of ids."""
        return self._as_ids(
            self.similarity.reached(*overlaps(left, right)), left, right
        )

    def join(self, sets: Sets) -> np.ndarray:
        """The links within a region, whose first sets are its pivots. A link may come repeatedly.

        Pivots are compared with every set, and so need not enter the cells.
        """
        if len(sets) <= self.pivots:
            return self.compare(sets, sets)
        links, cells, settled = self.divide(sets, sets[: self.pivots])
        rest, cells, is_open = (
            sets[self.pivots :],
            cells[self.pivots :],
            ~settled[self.pivots :],
        )
        if is_worth_partitioning(
            np.sum(cells.sum(axis=0) ** 2), is_open.sum(), len(rest)
        ):
            within_cells = (self.join(rest[cell]) for cell in cells.T if cell.sum() > 1)
            return np.hstack([links, *within_cells])
        return (
            np.hstack([links, self.compare(rest[is_open], rest)])
            if is_open.any()
            else links
        )

    def _measure(self, left: Sets, right: Sets) -> tuple[np.ndarray, np.ndarray]:
        """Whether each two sets are linked, and their distance."""
        shared, union = overlaps(left, right)
        return self.similarity.reached(shared, union), 1 - shared / union

    def _as_ids(self, linked: np.ndarray, left: Sets, right: Sets) -> np.ndarray:
        pairs = np.array(linked.nonzero())
        if self.spanning:
            ids = np.concatenate([left.ids, right.ids])
            pairs[1] += len(left)
            links = np.array([ids, ids[local_connected_components(len(ids), pairs)]])
        else:
            links = np.array([left.ids[pairs[0]], right.ids[pairs[1]]])
        return links[:, links[0] != links[1]]


def is_worth_partitioning(squared_cell_sizes, active_sets, all_sets):
    """Whether the cells hold clearly fewer pairs than comparing some active sets with all would.

    Where sets are about equally far from all pivots, every window holds them all and dividing would
    never end. This test makes each level shrink the regions by a fixed share. The arguments may be
    numbers or columns.
    """
    return squared_cell_sizes <= _MAX_REMAINING_WORK * active_sets * all_sets
