"""Bin-pack chunks into sequences using swap-based local search.

Chunks are hash-partitioned into bounded shards, each a random sample of the length distribution. Each shard starts
from a best-fit packing. Underfull bins then exchange chunks through moves, one-for-one swaps, or two-for-one swaps in
either direction. The fuller bin always gains, which increases the sum of squared loads and eventually empties the
least-loaded bins.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from sirenhouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from sirenhouse.llm.best_fit import best_fit_decreasing
from sirenhouse.llm.pieces import SEQUENCE_TOKENS
from sirenhouse.operators.joins import hash_bucket
from sirenhouse.scratch import materialize_observed

CHUNKS_PER_SHARD = 20_000


def pack_by_swaps(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, overwriting those columns if present.

    `chunks_df` has a `length` between 1 and `capacity`, as produced by `split_into_chunks`. Chunks in a sequence are
    contiguous from offset 0. Chunks of null or zero length use no capacity and get nulls. Duplicate rows are packed
    independently, and other columns are preserved. Each task holds about `shard_pieces` rows regardless of data skew.
    """
    input_df = chunks_df.drop("sequence_id", "offset")
    # Materialize the row IDs before use so that a retried task assigns its rows to the same shards.
    indexed_df, metrics = materialize_observed(
        input_df.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("piece")
        )
    )
    num_shards = max(1, math.ceil(metrics["rows"] / shard_pieces))
    schema = (
        StructType([indexed_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        rows = shard.sort_by("row")["piece"].combine_chunks()
        lengths = np.asarray(rows.field("length").fill_null(0))
        nonempty_indices = np.flatnonzero(lengths)
        sizes = lengths[nonempty_indices].tolist()
        bins = improve_by_swaps(best_fit_decreasing(sizes, capacity), sizes, capacity)

        order = nonempty_indices[[item for items in bins for item in items]]
        bin_offsets = lengths_to_offsets([len(items) for items in bins])
        bin_ids = offsets_to_row_indices(bin_offsets)
        token_offsets = lengths_to_offsets(lengths[order])
        sequence_ids, offsets = np.zeros((2, len(rows)), np.int64)
        sequence_ids[order] = bin_ids * num_shards + key[0].as_py()
        offsets[order] = token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]]
        is_empty = lengths == 0
        return pa.table(
            [
                rows,
                pa.array(sequence_ids, mask=is_empty),
                pa.array(offsets, mask=is_empty),
            ],
            names=schema.names,
        )

    sharded_df = indexed_df.withColumn("shard", hash_bucket(["row"], num_shards))
    return (
        sharded_df.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def improve_by_swaps(
    bins: Sequence[Sequence[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items until no bin can gain from an emptier one or the bin count reaches its lower bound."""
    current_bins = [list(items) for items in bins]
    min_bins = -(-sum(sizes) // capacity)
    while (
        len(current_bins) > min_bins and _SwapPass(current_bins, sizes, capacity).run()
    ):
        current_bins = [items for items in current_bins if items]
    return current_bins


class _SwapPass:
    """A single pass over the underfull bins, fullest first, that fills each one from those still pending.

    Pending bins provide swap candidates of one or two items. Candidate sizes are tracked in a bitset, so the largest
    candidate that fits can be found without scanning the bins.
    """

    def __init__(self, bins: list[list[int]], sizes: Sequence[int], capacity: int):
        self._bins = bins
        self._sizes = sizes
        self._capacity = capacity
        self._offers: dict[tuple[int, int], dict[int, tuple[int, ...]]] = defaultdict(
            dict
        )
        self._offered_sizes = {1: 0, 2: 0}
        self._waiting: dict[int, dict[tuple[int, int], tuple[int, ...]]] = {}
        self._queue: list[tuple[int, int]] = []
        for bin_id in range(len(bins)):
            self._enter(bin_id)

    def run(self) -> int:
        """Update the bins in place and return the number of swaps."""
        num_swaps = 0
        while self._queue:
            free_space, bin_id = heapq.heappop(self._queue)
            if bin_id in self._waiting and free_space == self._room(bin_id):
                self._leave(bin_id)
                while self._trade(bin_id):
                    num_swaps += 1
        return num_swaps

    def _trade(self, bin_id: int) -> bool:
        """Apply the swap that increases this bin's load the most. Return False if no swap increases it."""
        free_space = self._room(bin_id)
        best_gain = 0
        best_swap = None
        if not free_space:
            return False
        for (outgoing_count, outgoing_size), outgoing in {
            (0, 0): (),
            **self._lots(bin_id),
        }.items():
            for count in (1, 2) if outgoing_count == 1 else (1,):
                size = (
                    self._offered_sizes[count] & ((2 << outgoing_size + free_space) - 1)
                ).bit_length() - 1
                if size - outgoing_size > best_gain:
                    best_gain = size - outgoing_size
                    best_swap = (outgoing, (count, size))
        if best_swap is None:
            return False

        outgoing, candidate_key = best_swap
        donor_id, incoming = next(reversed(self._offers[candidate_key].items()))
        self._leave(donor_id)
        self._bins[bin_id] = [
            item for item in self._bins[bin_id] if item not in outgoing
        ] + list(incoming)
        self._bins[donor_id] = [
            item for item in self._bins[donor_id] if item not in incoming
        ] + list(outgoing)
        self._enter(donor_id)
        return True

    def _enter(self, bin_id: int) -> None:
        if self._bins[bin_id] and (free_space := self._room(bin_id)):
            heapq.heappush(self._queue, (free_space, bin_id))
            self._waiting[bin_id] = self._lots(bin_id)
            for (count, size), items in self._waiting[bin_id].items():
                self._offers[count, size][bin_id] = items
                self._offered_sizes[count] |= 1 << size

    def _leave(self, bin_id: int) -> None:
        for count, size in self._waiting.pop(bin_id):
            del self._offers[count, size][bin_id]
            if not self._offers[count, size]:
                self._offered_sizes[count] ^= 1 << size

    def _lots(self, bin_id: int) -> dict[tuple[int, int], tuple[int, ...]]:
        """Return a bin's one- and two-item swap candidates, keyed by (item count, total size)."""
        items_by_size = defaultdict(list)
        for item in self._bins[bin_id]:
            items_by_size[self._sizes[item]].append(item)
        items = [item for group in items_by_size.values() for item in group[:2]]
        pairs = {
            (2, self._sizes[a] + self._sizes[b]): (a, b)
            for a, b in combinations(items, 2)
        }
        return pairs | {(1, size): (group[0],) for size, group in items_by_size.items()}

    def _room(self, bin_id: int) -> int:
        return self._capacity - sum(map(self._sizes.__getitem__, self._bins[bin_id]))
