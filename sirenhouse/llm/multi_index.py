"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

A rotation learned by iterative quantization (Gong and Lazebnik, 2011) maps each vector to a 64-bit code. Each index
block splits its codes into m substrings and builds one hash table per substring. Two codes that differ in fewer than
m(f + 1) bits differ in at most f bits of some substring, so probing all tables with up to f bit flips retrieves every
code within that Hamming radius (Norouzi, Punjani and Fleet, 2012). Candidates are then reranked by exact cosine
similarity.

The search radius adapts to each query. It grows until a vector as close as the current k-th best would fall within
it with the target probability. This keeps the radius small when neighbours are close and preserves recall when they
are not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, exists

from sirenhouse.llm.arrays import lengths_to_offsets, concat_ranges
from sirenhouse.llm.vectors import (
    BLOCK_COMPONENTS,
    TopKScores,
    to_matrix,
    filter_finite_vectors,
    sample_matrix,
    search_in_tiles,
    store_index,
)

CODE_BITS = 64
ROTATION_SAMPLE_SIZE = 8192
ROTATION_STEPS = 30
TARGET_RECALL = 0.95


class BinaryEncoder:
    """Encodes vectors as binary codes by L2 normalization, centring, PCA and iterative quantization (ITQ)."""

    def __init__(self, sample: np.ndarray):
        self.width = sample.shape[1]
        unit_vectors = _l2_normalize(sample)
        self._mean = unit_vectors.sum(axis=0) / (len(unit_vectors) + 1)
        centred = unit_vectors - self._mean
        principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
        projected = centred @ principal_axes
        rotation = _nearest_rotation(
            np.random.default_rng(0).normal(size=(principal_axes.shape[1], CODE_BITS))
        )
        for _ in range(ROTATION_STEPS):
            # Add the current rotation to preserve directions that a small sample leaves unconstrained.
            rotation = _nearest_rotation(
                projected.T @ np.sign(projected @ rotation) + rotation
            )
        self._transform = principal_axes @ rotation

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (_l2_normalize(vectors) - self._mean) @ self._transform

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(self.rotate(vectors) > 0, axis=1).view(np.uint64).ravel()


class HashIndex(NamedTuple):
    entries: DataFrame
    coder: BinaryEncoder


def filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, null-free, nonzero vector, so that cosine similarity is defined."""
    return filter_finite_vectors(df).filter(
        exists("embedding", lambda component: component != 0)
    )


def build_hash_index(
    df: DataFrame, sample_size: int = ROTATION_SAMPLE_SIZE
) -> HashIndex:
    """Fit a rotation on at most `sample_size` vectors and store every valid vector with its binary code.

    Rows rejected by `filter_nonzero_vectors` are not indexed.
    """
    vectors = filter_nonzero_vectors(df)
    encoder = BinaryEncoder(sample_matrix(vectors, sample_size))

    def encode(column: pa.Array) -> pa.Array:
        return pa.array(encoder.codes(to_matrix(column, encoder.width)).view(np.int64))

    return HashIndex(
        store_index(vectors.withColumn("code", arrow_udf(encode, "long")("embedding"))),
        encoder,
    )


def search_nearest(
    index: HashIndex,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as query_id, rank (1-based), vec_id and score.

    The score is the cosine similarity. `recall` is the target probability of finding the k-th neighbour; closer
    neighbours are found more often. Queries rejected by `filter_nonzero_vectors` produce no rows, and entries with
    the query's own id are excluded. Ties go to the smaller vec_id, duplicate entries are preserved, and shorter
    vectors are zero-padded. Other columns are ignored.
    """
    encoder = index.coder
    z_score = NormalDist().inv_cdf(recall)

    def search_tile(
        entries: pa.Table, query_batch: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = np.asarray(entries["vec_id"])
        vectors = _rescale(to_matrix(entries["embedding"], encoder.width))
        norms = np.linalg.norm(vectors, axis=1)
        tables = SubstringTables(np.asarray(entries["code"]).view(np.uint64))
        matrix = _rescale(to_matrix(query_batch["embedding"], encoder.width))
        centred_norms = np.linalg.norm(encoder.rotate(matrix), axis=1)

        for query_id, query, code, centred_norm in zip(
            np.asarray(query_batch["vec_id"]),
            matrix,
            encoder.codes(matrix),
            centred_norms,
        ):
            top_k = TopKScores(k, float)
            query_norm = np.linalg.norm(query)
            for radius, candidates in tables.shells(code):
                candidates = candidates[ids[candidates] != query_id]
                # Unlike matmul, einsum gives identical vectors identical results regardless of row position.
                dot_products = np.einsum(
                    "ij,j->i", vectors.take(candidates, axis=0), query
                )
                top_k.offer(
                    ids[candidates], dot_products / (norms[candidates] * query_norm)
                )
                if radius >= _hamming_search_radius(
                    top_k.to_beat, centred_norm, z_score
                ):
                    break
            yield top_k.ids, top_k.scores

    block_rows = block_rows or BLOCK_COMPONENTS // max(encoder.width, 16)
    return search_in_tiles(
        index.entries,
        filter_nonzero_vectors(queries),
        search_tile,
        k,
        "double",
        block_rows,
    )


class SubstringTables:
    """Hash tables over one block's codes, one per substring. Each substring has about log2(number of codes) bits."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        num_tables = round(CODE_BITS / min(max(math.log2(len(codes)), 4), 16))
        bit_offsets = np.linspace(0, CODE_BITS, num_tables + 1).astype(int).tolist()
        self._tables = [
            _SubstringTable(codes, low, high - low)
            for low, high in zip(bit_offsets, bit_offsets[1:])
        ]

    def shells(self, code: np.uint64) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each radius from 0 up with the indices of the rows at exactly that Hamming distance from `code`.

        Each radius increment probes one of the tables with one more bit flip.
        """
        distances = np.full(len(self._codes), CODE_BITS + 1, np.uint8)
        for radius in range(CODE_BITS + 1):
            num_flips, table_idx = divmod(radius, len(self._tables))
            candidates = self._tables[table_idx].probe(code, num_flips)
            distances[candidates] = np.bitwise_count(self._codes[candidates] ^ code)
            yield radius, np.flatnonzero(distances == radius)


class _SubstringTable:
    def __init__(self, codes: np.ndarray, shift: int, num_bits: int):
        self._shift = shift
        self._mask = (1 << num_bits) - 1
        keys = (codes >> np.uint64(shift) & np.uint64(self._mask)).astype(np.int64)
        self._rows = np.argsort(keys)
        self._counts = np.bincount(keys, minlength=1 << num_bits)
        self._starts = lengths_to_offsets(self._counts)
        popcounts = np.bitwise_count(np.arange(1 << num_bits))
        self._patterns = [
            np.flatnonzero(popcounts == num_flips) for num_flips in range(num_bits + 2)
        ]

    def probe(self, code: np.uint64, num_flips: int) -> np.ndarray:
        """Return the indices of the rows whose substring differs from that of `code` in exactly `num_flips` bits."""
        keys = self._patterns[num_flips] ^ (int(code) >> self._shift & self._mask)
        return self._rows[concat_ranges(self._starts[keys], self._counts[keys])]


def _hamming_search_radius(cosine: float, centred_norm: float, z_score: float) -> float:
    """Return a probabilistic upper bound on the Hamming distance of a vector with this cosine similarity to the query.

    Each bit differs with probability angle / pi. The angle is measured at the centroid, whose distance from the
    query is `centred_norm`.
    """
    chord_length = math.sqrt(max(2 - 2 * cosine, 0))
    if chord_length >= 2 * centred_norm:
        return CODE_BITS
    flip_prob = 2 * math.asin(chord_length / (2 * centred_norm)) / math.pi
    return CODE_BITS * flip_prob + z_score * math.sqrt(
        CODE_BITS * flip_prob * (1 - flip_prob)
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
