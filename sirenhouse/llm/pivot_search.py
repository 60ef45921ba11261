"""Exact top-k inner product search using a pivot table (Micó, Oncina and Vidal's LAESA, 1994).

Every vector is stored with its Euclidean distances to a set of pivots. For a query q and a candidate x, the triangle
inequality gives d(q, x) >= |d(q, p) - d(x, p)| for each pivot p. The largest of these gives an upper bound on the
score, since q·x = (|q|² + |x|² - d(q, x)²) / 2. Candidates are scored in descending order of upper bound until the
next bound falls below the k-th best score. The search terminates early on clustered data; on unstructured data it
scores nearly every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, floor, lit, transform

from sirenhouse.llm.arrays import pack_matrix, unpack_binary
from sirenhouse.llm.vectors import (
    BLOCK_COMPONENTS,
    TopKScores,
    to_matrix,
    filter_finite_vectors,
    sample_matrix,
    search_in_tiles,
    store_index,
)

NUM_PIVOTS = 64
PIVOT_SAMPLE_SIZE = 4096
INITIAL_BATCH_SIZE = 32
# Distances are stored as float32. Bounds are relaxed by more than the rounding error so that they remain valid.
ROUNDING_TOLERANCE = 2.0**-21


class PivotTable(NamedTuple):
    entries: DataFrame
    pivots: np.ndarray


def quantize(df: DataFrame, scale: int = 256) -> DataFrame:
    """Return vec_id and embedding, with each component x quantized to floor(scale * x).

    Drops rows with a null id, a null vector, or a null or non-finite component. Also drops vectors whose norm is
    large enough for their scores to overflow 64 bits.
    """
    vectors = filter_finite_vectors(df)
    squared_norm_bound = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + (F.abs(x) * scale + 1) ** 2
    )
    quantized = transform("embedding", lambda x: floor(x * scale))
    return vectors.filter(squared_norm_bound < 2.0**63).select(
        "vec_id", quantized.alias("embedding")
    )


def build_pivot_table(
    vectors: DataFrame,
    num_pivots: int = NUM_PIVOTS,
    sample_size: int = PIVOT_SAMPLE_SIZE,
) -> PivotTable:
    """Store all integer `vectors` with their distances to well-separated pivots from at most `sample_size` rows."""
    pivots = far_apart(sample_matrix(vectors, sample_size), num_pivots)

    def compute_distances(column: pa.Array) -> pa.Array:
        return pack_matrix(pivot_distances(to_matrix(column, pivots.shape[1]), pivots))

    entries = vectors.select(
        "vec_id",
        "embedding",
        arrow_udf(compute_distances, "binary")("embedding").alias("distances"),
    )
    return PivotTable(store_index(entries), pivots)


def search_exact(
    table: PivotTable, queries: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Return up to `k` highest inner products per query as query_id, rank (1-based), vec_id and score.

    `queries` must be integer vectors, like those in the table. Entries with the query's own id are excluded. Ties go
    to the smaller vec_id, duplicate entries are preserved, and shorter vectors are zero-padded. An empty table or
    query set produces no rows.
    """
    pivots = table.pivots
    dim = pivots.shape[1]

    def search_tile(
        entries: pa.Table, query_batch: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        distances = unpack_binary(entries["distances"], np.float32)[0].reshape(
            len(entries), -1
        )
        block = PivotBlock(
            np.asarray(entries["vec_id"]),
            to_matrix(entries["embedding"], dim),
            distances,
        )
        matrix = to_matrix(query_batch["embedding"], dim)
        for query_id, query, query_distances in zip(
            np.asarray(query_batch["vec_id"]), matrix, pivot_distances(matrix, pivots)
        ):
            top_k = block.search(query_id, query, query_distances, k)
            yield top_k.ids, top_k.scores

    return search_in_tiles(
        table.entries,
        queries,
        search_tile,
        k,
        "long",
        block_rows or BLOCK_COMPONENTS // max(dim, 16),
    )


def far_apart(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to `num_pivots` pivots by farthest-first traversal of `sample`, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < num_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def pivot_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(matrix - pivot, axis=1) for pivot in pivots]
    ).astype(np.float32)


class PivotBlock:
    """The block of a pivot table searched by one task. `scored` counts the inner products computed so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._squares = (vectors**2).sum(axis=1)
        self._distances = np.ascontiguousarray(distances.T)
        self._farthest, self._largest_square = (
            float(distances.max()),
            self._squares.max(),
        )
        self.scored = 0

    def search(
        self, query_id: int, query: np.ndarray, query_distances: np.ndarray, k: int
    ) -> TopKScores:
        upper_bounds = self._score_caps(query, query_distances)
        order = np.argsort(-upper_bounds)
        order = order[self._ids[order] != query_id]
        top_k = TopKScores(k, np.int64)
        start = 0
        batch_size = INITIAL_BATCH_SIZE
        while start < len(order) and upper_bounds[order[start]] >= top_k.to_beat:
            batch = order[start : start + batch_size]
            batch = batch[upper_bounds[batch] >= top_k.to_beat]
            top_k.offer(self._ids[batch], self._inner_products(batch, query))
            start = start + batch_size
            batch_size = min(2 * batch_size, 2048)
        return top_k

    def _score_caps(self, query: np.ndarray, query_distances: np.ndarray) -> np.ndarray:
        lower_bounds = np.zeros(len(self._ids), np.float32)
        for entry_distances, query_distance in zip(self._distances, query_distances):
            np.maximum(
                lower_bounds, np.abs(entry_distances - query_distance), out=lower_bounds
            )
        lower_bounds = np.maximum(
            lower_bounds.astype(float)
            - ROUNDING_TOLERANCE * (self._farthest + float(query_distances.max())),
            0,
        )
        return (
            (self._squares + query @ query) * (1 + ROUNDING_TOLERANCE) - lower_bounds**2
        ) / 2

    def _inner_products(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using the faster float64 when no sum can reach 2 ** 53 and int64 otherwise."""
        self.scored += len(rows)
        dtype = float if self._largest_square * (query @ query) < 2.0**104 else np.int64
        vectors = self._vectors.take(rows, axis=0).astype(dtype, copy=False)
        return (vectors @ query.astype(dtype)).astype(np.int64)
