"""Shortest-path search in the tropical semiring, vectorized over a batch of lattices."""

from itertools import pairwise

import numpy as np

from chartlake.llm import ragged
from chartlake.llm.pieces.machines import Arcs, MergeGrammar


def shortest_path(
    arcs: Arcs, weights: np.ndarray, grammar: MergeGrammar | None, start_state: int
) -> Arcs:
    """Return the minimum-weight path through a lattice composed with `grammar`, left to right.

    `weights` holds the weight of each piece. Ties at a position go to the path that ends in the
    longest piece. The grammar allows only one path to each position, so it is safe to keep only
    the best state there.

    Every path visits the cut points, the positions that no arc spans. The segments between them are
    independent, and step n relaxes the nth position of all segments at once.
    """
    size = arcs.target.max() + 1
    span_deltas = np.bincount(arcs.source + 1, minlength=size) - np.bincount(
        arcs.target, minlength=size
    )
    is_cut_point = np.cumsum(span_deltas) == 0
    cut_points = np.flatnonzero(is_cut_point)
    step = ragged.local_indices(cut_points)[arcs.target - 1]
    order = np.argsort(step.astype(np.min_scalar_type(step.max())), kind="stable")
    source, target, piece = (column[order] for column in arcs)

    # Redirect arcs that start at a cut point to start at position 0, which has no incoming arcs.
    origin = np.where(is_cut_point[source], 0, source)
    distance = np.append(0, np.full(size - 1, np.inf))
    state = np.full(size, start_state, piece.dtype)
    best_arc = np.zeros(size, np.int64)
    for start, stop in pairwise(ragged.offsets_of(np.bincount(step)).tolist()):
        src = origin[start:stop]
        dst = target[start:stop]
        pieces = piece[start:stop]
        cost = distance[src] + weights[pieces]
        if grammar:
            cost += grammar.weights(state[src], pieces)
        np.minimum.at(distance, dst, cost)
        best = np.flatnonzero(cost == distance[dst])
        np.maximum.at(best_arc, dst[best], start + best)
        state[dst] = piece[best_arc[dst]]

    on_path = np.zeros(size, bool)
    positions = cut_points[1:]
    while len(positions):
        on_path[positions] = True
        positions = origin[best_arc[positions]]
        positions = positions[positions > 0]
    path_arcs = best_arc[on_path]
    return Arcs(source[path_arcs], target[path_arcs], piece[path_arcs])
