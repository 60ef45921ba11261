"""Task-side helpers for ragged arrays (flat values plus offsets) and their conversion to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sirenhouse.llm.memory import release_freed_memory

# Per-row overhead added when sizing chunks, which bounds the row count even if all texts are empty.
ROW_BYTES = 128


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a well-distributed uint64 with the SplitMix64 step. Distinct integers never collide."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row `lengths` to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all `columns`."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values independently of the other rows. An empty row sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark transfers without per-element processing."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values).reshape(-1),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    return pack_binary(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column that has no nulls. The values are read-only."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = column.buffers()
    is_large_type = column.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large_type else np.int32,
        column.offset + len(column) + 1,
    )
    offsets = offsets[column.offset :].astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column that has no nulls."""
    return np.asarray(pc.list_flatten(column)), lengths_to_offsets(
        np.asarray(pc.list_value_length(column))
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose `sizes` sum to at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of about `chunk_bytes` bytes to bound a task's working memory."""
    return slice_by_size(np.asarray(pc.binary_length(texts)) + ROW_BYTES, chunk_bytes)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split `batches` by the size of their `text` column, and release the worker's freed memory after the last one."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], chunk_bytes):
            yield batch[row_slice]
    release_freed_memory()
