"""Quality selection by importance resampling (Xie et al., "Data Selection for Language Models", 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted in a single pass: one on the target texts and one
on all raw texts. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise
to the log weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, struct, xxhash64

from sirenhouse.llm.arrays import (
    splitmix64,
    row_sums,
    chunk_text_batches,
    unpack_binary,
)
from sirenhouse.llm.fitting import CELL_SCHEMA, sum_sparse_cells, to_sparse_cells
from sirenhouse.llm.text import (
    LETTER,
    NUMBER,
    byte_classes,
    class_runs,
    apply_text_udf,
    span_hashes,
    sanitize_text,
)
from sirenhouse.operators.ordering import with_position
from sirenhouse.scratch import materialize

NUM_BUCKETS = 10_000
CHUNK_BYTES = 2**20


def fit_log_ratios(
    documents: DataFrame, target_col: str = "is_target", buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the target texts to its probability in all texts.

    `target_col` names a boolean column, with null treated as false. The target model is smoothed towards the raw
    model, so every ratio is 1 if there are no target texts. Rows are not deduplicated before counting.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * buckets, np.int64)
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            ngrams, offsets = hashed_ngrams(chunk["text"], buckets)
            in_target = np.repeat(np.asarray(chunk["target"]), np.diff(offsets))
            counts += np.bincount(ngrams + buckets * in_target, minlength=len(counts))
        yield to_sparse_cells(counts)

    texts = documents.select(
        sanitize_text().alias("text"), col(target_col).eqNullSafe(True).alias("target")
    )
    other_counts, target_counts = sum_sparse_cells(
        texts.mapInArrow(count_ngrams, CELL_SCHEMA), 2, buckets
    )
    raw_probs = (other_counts + target_counts + 1) / (
        other_counts.sum() + target_counts.sum() + buckets
    )
    return np.log(
        (target_counts + buckets * raw_probs)
        / (target_counts.sum() + buckets)
        / raw_probs
    )


def resample(
    documents: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Sample exactly `k` documents (all, if fewer). Return doc_id, log_weight, draw and selected for every row.

    `draw` is the 1-based sampling rank, so filtering on `draw <= size` gives any smaller sample. The noise is derived
    from `seed`, doc_id and text, so the result is deterministic across clusters. Null or empty texts have a log
    weight of 0. Rows with the same doc_id and text get consecutive ranks. Other columns are ignored.
    """

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        ngrams, offsets = hashed_ngrams(texts, len(log_ratios))
        return pa.array(row_sums(log_ratios.take(ngrams), offsets))

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    weighted = documents.select(
        "doc_id",
        apply_text_udf(compute_log_weights, "double", "text", CHUNK_BYTES).alias(
            "log_weight"
        ),
        (-log(-log(uniform))).alias("gumbel"),
    )
    sort_key = struct((-col("log_weight") - col("gumbel")).alias("key"), "doc_id")
    return with_position(
        materialize(weighted).withColumn("order", sort_key), "order"
    ).select(
        "doc_id",
        "log_weight",
        col("position").alias("draw"),
        (col("position") <= k).alias("selected"),
    )


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and its bigram with the previous token, plus per-text offsets.

    Tokens are runs of alphanumeric characters or of other symbols. Case is preserved because all-caps text signals
    low quality.
    """
    data, byte_offsets = unpack_binary(texts)
    classes = byte_classes(data)
    classes[classes == NUMBER] = LETTER
    starts, ends = class_runs(classes, byte_offsets)
    tokens = span_hashes(data, starts, ends)
    token_offsets = np.searchsorted(starts, byte_offsets)
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[token_offsets[token_offsets < len(tokens)]] = 0
    ngrams = np.column_stack([tokens, splitmix64(prev_tokens) + tokens]).ravel()
    return ((ngrams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    ), 2 * token_offsets
