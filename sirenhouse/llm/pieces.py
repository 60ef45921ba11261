"""Tokenize documents and split them into chunks that each fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sirenhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    chunk_text_batches,
)
from sirenhouse.llm.bpe import CHUNK_BYTES, BytePairCodec
from sirenhouse.llm.text import sanitize_text

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")


def split_into_chunks(
    documents: DataFrame,
    codec: BytePairCodec,
    seq_len: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it only if it exceeds `seq_len` tokens.

    The first chunk holds the remainder and all others are full, so no tokens are dropped. Returns doc_id, piece
    (0-based chunk index), start (token offset within the document), length, and ids (little-endian uint32).

    A null or empty text produces one chunk containing only `eos_id`. Every row is treated as a document, even if its
    doc_id is null or duplicated. Other columns are ignored.
    """
    return select_id_and_text(documents).mapInArrow(
        lambda batches: iter_chunk_batches(batches, codec, seq_len, eos_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def iter_chunk_batches(
    batches: Iterable[pa.RecordBatch], codec: BytePairCodec, seq_len: int, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk the documents of one partition. See `split_into_chunks`."""
    for batch in chunk_text_batches(batches, CHUNK_BYTES):
        token_ids, offsets = codec.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // seq_len)
        doc_indices = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
        chunk_indices = concat_ranges(0, chunk_counts)
        ends = (doc_lengths - (chunk_counts - 1) * seq_len)[
            doc_indices
        ] + chunk_indices * seq_len
        lengths = np.minimum(ends, seq_len)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pack_binary(
                    np.insert(token_ids, offsets[1:], eos_id).astype(ID_TYPE),
                    lengths_to_offsets(lengths),
                ),
            }
        )
