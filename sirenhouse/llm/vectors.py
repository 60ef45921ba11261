"""Shared vector search utilities: vector validation and tiled search of a query set against an index."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
)

from sirenhouse.llm.arrays import from_list_array
from sirenhouse.llm.fitting import sample_per_label
from sirenhouse.operators.joins import hash_bucket
from sirenhouse.operators.ordering import top_rows
from sirenhouse.scratch import materialize, materialize_observed

# Approximate number of vector components per index block or query block.
BLOCK_COMPONENTS = 2**20

# Takes an index block and a query block, and yields the top ids and scores for each query.
TileSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` (as doubles) from rows with a non-null id and only finite components."""
    vectors_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    return vectors_df.filter(col("vec_id").isNotNull() & is_finite)


def sample_matrix(vectors_df: DataFrame, limit: int) -> np.ndarray:
    """Sample at most `limit` distinct vectors into a matrix, zero-padded to the largest dimension in `vectors_df`."""
    dimension = vectors_df.agg(F.max(size("embedding"))).first()[0] or 1
    sample = sample_per_label(
        vectors_df.withColumn("label", lit(0)), "embedding", limit
    ).toArrow()
    return to_matrix(sample.sort_by("lot")["embedding"], dimension)


def to_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert a vector column to a matrix of doubles, one row per vector, zero-padding shorter vectors."""
    values, offsets = from_list_array(column)
    if np.diff(offsets).max(initial=0) > dimension:
        raise ValueError(
            f"a vector has more than the {dimension} components of the index"
        )
    matrix = np.zeros((len(column), dimension))
    matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return matrix


def store_index(entries_df: DataFrame) -> DataFrame:
    """Materialize index entries for reuse, with a unique row id so that even duplicate rows are bucketed evenly."""
    return materialize(entries_df.withColumn("number", monotonically_increasing_id()))


class TopKScores:
    """Track the `k` highest scores seen so far, breaking ties by smallest id."""

    def __init__(self, k: int, dtype: np.typing.DTypeLike):
        self.k = k
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0, dtype)

    @property
    def to_beat(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -math.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if (eligible := scores >= self.to_beat).any():
            ids = np.concatenate([self.ids, ids[eligible]])
            scores = np.concatenate([self.scores, scores[eligible]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


def search_in_tiles(
    index_df: DataFrame,
    queries_df: DataFrame,
    search_fn: TileSearch,
    k: int,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Search every query block against every index block and merge the top `k` results per query.

    Neither side is broadcast, since both grow with the data. Queries are deduplicated by `vec_id`, keeping the
    lexicographically smallest embedding.
    """
    deduped_df, metrics = materialize_observed(
        queries_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    index_blocks, query_blocks = (
        max(1, math.ceil(count / block_rows))
        for count in (index_df.count(), metrics["rows"])
    )

    def assign_tiles(
        df: DataFrame,
        key: str,
        bucket_axis: tuple[str, int],
        replica_axis: tuple[str, int],
    ) -> DataFrame:
        replica_ids = explode(sequence(lit(0).cast("long"), lit(replica_axis[1] - 1)))
        return df.withColumn(
            bucket_axis[0], hash_bucket([key], bucket_axis[1])
        ).withColumn(replica_axis[0], replica_ids)

    def search_tile(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(index_block) or not len(query_block):
            return pa.table({})
        ids, scores = zip(*search_fn(index_block, query_block))
        query_ids = np.repeat(
            np.asarray(query_block["vec_id"]), [len(match_ids) for match_ids in ids]
        )
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    axes = [("index_block", index_blocks), ("query_block", query_blocks)]
    index_tiles = assign_tiles(index_df, "number", *axes).groupBy(
        "index_block", "query_block"
    )
    query_tiles = assign_tiles(deduped_df, "vec_id", *reversed(axes)).groupBy(
        "index_block", "query_block"
    )
    matches_df = index_tiles.cogroup(query_tiles).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    ranked_df = top_rows(matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")
