"""Best-fit-decreasing bin packing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024)."""

from __future__ import annotations

from collections.abc import Sequence


class CapacityTree:
    """Segment tree that indexes open bins by remaining capacity, with one leaf per capacity value.

    Each node stores the maximum remaining capacity in its subtree, so a search takes O(log capacity) steps
    regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_index: int, remaining: int) -> None:
        self._bins[remaining].append(bin_index)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size`; return its index and remaining capacity, or None if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        remaining = node - self._leaves
        bin_index = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_index, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items largest first, breaking ties by input order; return each bin as a list of indices into `sizes`."""
    if sizes and not 0 < min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"lengths must be between 1 and {capacity}")
    bins: list[list[int]] = []
    tree = CapacityTree(capacity)
    for item_index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_index, remaining = tree.take_tightest(sizes[item_index]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item_index)
        tree.add(bin_index, remaining - sizes[item_index])
    return bins
