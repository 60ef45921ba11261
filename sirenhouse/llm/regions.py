"""Exact Jaccard self-join of one Voronoi region within a single task.

A set's *home region* is that of its nearest pivot, and its *radius* is the distance to that pivot. Given two matching
sets, let y be the one with the smaller radius and p its pivot. By the triangle inequality the other set, x, satisfies

    d(x, p) <= d(x, y) + d(y, p) <= distance threshold + radius of x.

So x is replicated to every region whose pivot is within that bound, which includes y's home region. At every level of
the recursion a pair is counted only in that region, so each match is found exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sirenhouse.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    from_list_array,
)

# Widens the replication bound to absorb floating-point error. Matches themselves use exact integer arithmetic.
EPSILON = 1e-9
PIVOTS_PER_SPLIT = 16
# A region is split only if its subregions together contain at most this fraction of its candidate pairs.
MAX_SPLIT_FRACTION = 0.75
LEAF_SETS = 128
BLOCK_SETS = 1024
BLOCK_ATOMS = 2048


class ShingleSets:
    """Shingle sets read from an Arrow struct column with fields node, copies, size, atoms and starts."""

    def __init__(self, column: pa.StructArray):
        self.nodes, self.copies, self.sizes = (
            np.asarray(column.field(name)) for name in ("node", "copies", "size")
        )
        self.atoms, self.bounds = from_list_array(column.field("atoms"))
        starts = from_list_array(column.field("starts"))[0]
        ends = np.roll(starts, -1)
        ends[self.bounds[1:] - 1] = self.sizes
        self.weights = ends - starts

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes as matrices of shape (len(left), len(right))."""
        sides = [self._entries(rows) for rows in (left, right)]
        common_atoms = np.intersect1d(
            *(self.atoms[entry_indices] for _, entry_indices in sides)
        )
        intersection = np.zeros((len(left), len(right)))
        for start in range(0, len(common_atoms), BLOCK_ATOMS):
            atoms = common_atoms[start : start + BLOCK_ATOMS]
            intersection += (
                self._dense(*sides[0], atoms) @ np.sign(self._dense(*sides[1], atoms)).T
            )
        intersection = intersection.astype(np.int64)
        return intersection, self.sizes[left, None] + self.sizes[right] - intersection

    def far_apart(self, rows: np.ndarray, distance_threshold: float) -> np.ndarray:
        """Greedily select well-separated pivots from `rows`. Nearby pivots would only produce redundant regions."""
        intersection, union = self.compare(rows, rows)
        is_close = 1 - intersection / union < min(2 * distance_threshold, 1)
        selected = []
        for candidate in range(len(rows)):
            if not is_close[candidate, selected].any():
                selected.append(candidate)
        return rows[selected]

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.bounds[rows + 1] - self.bounds[rows]
        return offsets_to_row_indices(lengths_to_offsets(counts)), concat_ranges(
            self.bounds[rows], counts
        )

    def _dense(
        self, row_indices: np.ndarray, entry_indices: np.ndarray, atoms: np.ndarray
    ) -> np.ndarray:
        col_indices = np.searchsorted(atoms[:-1], self.atoms[entry_indices])
        found = atoms[col_indices] == self.atoms[entry_indices]
        matrix = np.zeros((row_indices[-1] + 1, len(atoms)))
        matrix[row_indices[found], col_indices[found]] = self.weights[
            entry_indices[found]
        ]
        return matrix


class RegionMembers(NamedTuple):
    """Row indices of the sets in a region, with their radii and home-region flags (one column per recursion level)."""

    rows: np.ndarray
    radii: np.ndarray
    homes: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> RegionMembers:
        return RegionMembers(
            self.rows[indexer], self.radii[indexer], self.homes[indexer]
        )


def pair_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the row-wise Jaccard distance between two columns of sets."""
    left_sets = ShingleSets(left)
    right_sets = ShingleSets(right)
    intersection = np.zeros(len(left), np.int64)
    for row in range(len(left)):
        left_span, right_span = (
            slice(sets.bounds[row], sets.bounds[row + 1])
            for sets in (left_sets, right_sets)
        )
        common = np.intersect1d(
            left_sets.atoms[left_span],
            right_sets.atoms[right_span],
            assume_unique=True,
            return_indices=True,
        )[1]
        intersection[row] = left_sets.weights[left_span][common].sum()
    return pa.array(
        1 - intersection / (left_sets.sizes + right_sets.sizes - intersection)
    )


def join_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Find matching sets within a region, or between two slices of a region.

    Returns one row per matched set rather than one per pair. `links` is the set's number of matching documents, and
    `other` is the representative of its connected component within this tile.
    """
    sets = ShingleSets(tile["set"].combine_chunks())
    slice_ids = np.asarray(tile["slice"])
    is_cross_slice = tile["low_slice"][0] != tile["high_slice"][0]
    level_matrices = (
        from_list_array(tile[name])[0].reshape(len(tile), -1)
        for name in ("radii", "homes")
    )
    roots = np.arange(len(tile))
    match_counts = np.zeros(len(tile), np.int64)

    for leaf in _leaves(
        sets,
        RegionMembers(np.arange(len(tile)), *level_matrices),
        1 - threshold_pct / 100,
    ):
        blocks = [
            leaf.take(slice(start, start + BLOCK_SETS))
            for start in range(0, len(leaf.rows), BLOCK_SETS)
        ]
        for left, right in combinations_with_replacement(blocks, 2):
            intersection, union = sets.compare(left.rows, right.rows)
            is_match = (
                100 * intersection >= threshold_pct * union
            ) & _region_owns_pair(sets, left, right)
            if is_cross_slice:
                is_match &= slice_ids[left.rows, None] != slice_ids[right.rows]
            if left is right:
                is_match = np.triu(is_match, 1)
            match_counts[left.rows] += is_match @ sets.copies[right.rows]
            match_counts[right.rows] += sets.copies[left.rows] @ is_match
            left_indices, right_indices = np.nonzero(is_match)
            _union_pairs(roots, left.rows[left_indices], right.rows[right_indices])

    matched = np.flatnonzero(match_counts)
    return pa.table(
        {
            "node": sets.nodes[matched],
            "other": sets.nodes[roots[matched]],
            "links": match_counts[matched],
        }
    )


def _leaves(
    sets: ShingleSets, members: RegionMembers, distance_threshold: float
) -> Iterator[RegionMembers]:
    """Recursively partition a region by new pivots until each leaf is small or too dense to benefit from splitting."""
    if len(members.rows) > LEAF_SETS:
        hashes = splitmix64(
            splitmix64(sets.nodes[members.rows]) + np.uint64(members.radii.shape[1])
        )
        pivots = sets.far_apart(
            members.rows[np.argsort(hashes)[:PIVOTS_PER_SPLIT]], distance_threshold
        )
        intersection, union = sets.compare(members.rows, pivots)
        distances = 1 - intersection / union
        nearest_pivot = distances.argmin(axis=1)
        radius = distances.min(axis=1)
        in_region = distances <= (radius + distance_threshold + EPSILON)[:, None]
        if (in_region.sum(axis=0) ** 2).sum() <= MAX_SPLIT_FRACTION * len(
            members.rows
        ) ** 2:
            radii = np.column_stack([members.radii, radius])
            for pivot, region_mask in enumerate(in_region.T):
                child_members = RegionMembers(
                    members.rows,
                    radii,
                    np.column_stack([members.homes, nearest_pivot == pivot]),
                )
                yield from _leaves(
                    sets, child_members.take(region_mask), distance_threshold
                )
            return
    yield members


def _region_owns_pair(
    sets: ShingleSets, left: RegionMembers, right: RegionMembers
) -> np.ndarray:
    """Return a mask of the pairs whose smaller-radius set is in its home region at every level.

    Ties on radius go to the smaller node id.
    """
    left_has_smaller_id = sets.nodes[left.rows, None] < sets.nodes[right.rows]
    is_owned = np.ones_like(left_has_smaller_id)
    for level in range(left.radii.shape[1]):
        left_radii = left.radii[:, level, None]
        right_radii = right.radii[:, level]
        use_left = (left_radii < right_radii) | (
            left_radii == right_radii
        ) & left_has_smaller_id
        is_owned &= np.where(
            use_left, left.homes[:, level, None], right.homes[:, level]
        )
    return is_owned


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair in the union-find forest `roots` in place, with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
