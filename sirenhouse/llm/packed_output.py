"""Best-fit-decreasing sequence packing into training-ready token matrices, with segment lengths and position ids.

Documents are tokenized map-side. Their chunks are then hash-partitioned into windows of bounded size, and one task
packs each window. Each window is therefore a random sample of chunk lengths, regardless of input order or
partitioning. Token ids are shuffled once, using the same integer width as the output matrices.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, octet_length
from xxhash import xxh3_64_intdigest

from sirenhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    pack_matrix,
    row_sums,
    from_list_array,
    unpack_binary,
)
from sirenhouse.llm.best_fit import best_fit_decreasing
from sirenhouse.llm.bpe import BytePairCodec
from sirenhouse.llm.pieces import (
    ID_TYPE,
    SEQUENCE_TOKENS,
    select_id_and_text,
    iter_chunk_batches,
)

WINDOW_TOKENS = 8 * 2**20
# Estimate used only to size windows. A token is at least one byte, so windows overshoot by at most about this factor.
BYTES_PER_TOKEN = 3
MATRIX_TOKENS = 2**20
SEQUENCE_SCHEMA = (
    "sequence_id long, id_bytes int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, starts array<long>"
)


class PackedMatrices(NamedTuple):
    """Packed sequences in the format a trainer consumes. `cu_seqlens` has one array per row."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[np.ndarray]


def build_packed_sequences(
    documents: DataFrame,
    codec: BytePairCodec,
    eos_id: int,
    seq_len: int = SEQUENCE_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Pack documents into one row per sequence of `seq_len` tokens. `eos_id` ends each document and pads the row.

    - input_ids, position_ids: one matrix row each, as little-endian unsigned integers of `id_bytes` bytes (2 if the
      vocabulary allows it, else 4). Positions reset to 0 at the start of each segment and are 0 in the padding.
    - cu_seqlens: cumulative segment lengths, starting at 0. The last value is the number of non-padding tokens.
    - doc_ids, starts: each segment's source document and its token offset within that document.

    Only documents longer than `seq_len` are split, and concatenating their segments in `starts` order reconstructs
    them. A null or empty text produces a segment containing only `eos_id`. Every row is treated as a document, even
    if its doc_id is null or duplicated. Other columns are ignored, and empty input produces no sequences.
    """
    dtype = np.dtype("<u2" if max(codec.size, eos_id + 1, seq_len) <= 2**16 else "<u4")
    batch_size = max(1, MATRIX_TOKENS // seq_len)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _with_shuffle_keys(
            iter_chunk_batches(batches, codec, seq_len, eos_id), dtype
        )

    def pack_window(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if window_batches := list(batches):
            base_id = TaskContext.get().partitionId() << 32
            window = pa.concat_batches(window_batches).sort_by("lot")
            bins = best_fit_decreasing(window["length"].to_pylist(), seq_len)
            for start in range(0, len(bins), batch_size):
                batch_bins = bins[start : start + batch_size]
                yield _fill_matrix(
                    np.full((len(batch_bins), seq_len), eos_id, dtype),
                    window,
                    batch_bins,
                    base_id + start,
                )

    texts = select_id_and_text(documents)
    estimated_tokens = (
        texts.agg(F.sum(ceil(octet_length("text") / BYTES_PER_TOKEN) + 1)).first()[0]
        or 1
    )
    chunks = texts.mapInArrow(
        encode, "doc_id long, start long, length long, ids binary, lot long, copy long"
    )
    return chunks.repartition(
        math.ceil(estimated_tokens / window_tokens), "lot", "copy"
    ).mapInArrow(pack_window, SEQUENCE_SCHEMA)


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write the output of `build_packed_sequences` to the new directory `path` and read it back.

    Writing Parquet lets Spark commit the files on any file system, so a lost executor leaves no partial shard.
    """
    sequences.write.options(
        compression="zstd", **{"parquet.enable.dictionary": "false"}
    ).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def to_matrices(shard: pa.Table | pa.RecordBatch) -> PackedMatrices:
    """View stored sequences as matrices, e.g. `to_matrices(pyarrow.parquet.read_table(file))`."""
    if not len(shard):
        return PackedMatrices(
            np.zeros((0, 0), np.uint16), np.zeros((0, 0), np.uint16), []
        )
    dtype = f"<u{shard['id_bytes'][0].as_py()}"
    input_ids, position_ids = (
        unpack_binary(shard[name], dtype)[0].reshape(len(shard), -1)
        for name in ("input_ids", "position_ids")
    )
    cu_seqlens, offsets = from_list_array(shard["cu_seqlens"])
    return PackedMatrices(input_ids, position_ids, np.split(cu_seqlens, offsets[1:-1]))


def _with_shuffle_keys(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Cast each chunk's token ids to `dtype` and add the shuffle keys `lot` and `copy`.

    `lot` is a hash of the chunk, and `copy` is a salt that spreads a task's duplicate chunks across partitions.
    A retried task produces the same rows, even if it reads its documents in a different order.
    """
    hash_counts = Counter()
    for batch in batches:
        token_ids, offsets = unpack_binary(batch["ids"], ID_TYPE)
        packed_ids = pack_binary(token_ids.astype(dtype), offsets)
        hashes = []
        salts = []
        for doc_id, start, chunk_bytes in zip(
            batch["doc_id"].to_pylist(),
            batch["start"].to_pylist(),
            packed_ids.to_pylist(),
        ):
            chunk_hash = (
                xxh3_64_intdigest(f"{doc_id} {start} ".encode() + chunk_bytes) >> 1
            )
            hashes.append(chunk_hash)
            salts.append(hash_counts[chunk_hash])
            hash_counts[chunk_hash] += 1
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "start", "length")
        }
        yield pa.record_batch(
            {**passthrough_columns, "ids": packed_ids, "lot": hashes, "copy": salts}
        )


def _fill_matrix(
    matrix: np.ndarray, window: pa.RecordBatch, bins: list[list[int]], base_id: int
) -> pa.RecordBatch:
    """Copy each bin's chunks into one row of the pre-padded `matrix` and return the resulting batch of sequences."""
    segments = window.take(
        [chunk_idx for chunk_indices in bins for chunk_idx in chunk_indices]
    )
    bin_offsets = lengths_to_offsets([len(chunk_indices) for chunk_indices in bins])
    token_ids, token_offsets = unpack_binary(segments["ids"], matrix.dtype)
    lengths = np.diff(token_offsets)

    token_mask = np.arange(matrix.shape[1]) < row_sums(lengths, bin_offsets)[:, None]
    position_ids = np.zeros_like(matrix)
    matrix[token_mask] = token_ids
    position_ids[token_mask] = np.arange(len(token_ids)) - np.repeat(
        token_offsets[:-1], lengths
    )
    segment_ends = (
        token_offsets[1:]
        - token_offsets[bin_offsets[offsets_to_row_indices(bin_offsets)]]
    ).astype(np.int32)
    return pa.record_batch(
        {
            "sequence_id": base_id + np.arange(len(bins)),
            "id_bytes": np.full(len(bins), matrix.itemsize, np.int32),
            "input_ids": pack_matrix(matrix),
            "position_ids": pack_matrix(position_ids),
            "cu_seqlens": to_list_array(
                np.insert(segment_ends, bin_offsets[:-1], 0),
                bin_offsets + np.arange(len(bin_offsets)),
            ),
            "doc_ids": to_list_array(segments["doc_id"], bin_offsets),
            "starts": to_list_array(segments["start"], bin_offsets),
        }
    )
