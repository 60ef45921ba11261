"""Vectorized scanning of UTF-8 text batches."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from sirenhouse.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slice_texts,
)
from sirenhouse.llm.memory import release_freed_memory

SPACE, LETTER, NUMBER, OTHER = range(4)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str,
    chunk_bytes: int,
) -> Column:
    """Apply `func` to whole texts in chunks of about `chunk_bytes`. Other columns stay in the JVM."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts(texts, chunk_bytes)]
        )
        release_freed_memory()
        return results

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(text_col))


def unicode_class(character: str) -> int:
    """Return the character's class. Combining marks count as letters so that they do not split words."""
    if character.isspace():
        return SPACE
    return {"L": LETTER, "M": LETTER, "N": NUMBER}.get(
        unicodedata.category(character)[0], OTHER
    )


def byte_classes(
    data: np.ndarray, classify: Callable[[str], int] = unicode_class
) -> np.ndarray:
    """Return the character class of each byte of valid UTF-8. Each distinct character is classified once."""
    ascii_classes = bytes(classify(chr(code)) for code in range(128)).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)

    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    char_offsets = np.append(
        np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_indices)
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(char_offsets), pa.py_buffer(non_ascii_bytes)]
    characters = pa.Array.from_buffers(
        pa.string(), len(char_offsets) - 1, buffers
    ).dictionary_encode()
    class_lookup = np.array(
        [classify(character) for character in characters.dictionary.to_pylist()],
        np.uint8,
    )
    classes[non_ascii_indices] = np.repeat(
        class_lookup[np.asarray(characters.indices)], np.diff(char_offsets)
    )
    return classes


def class_runs(
    classes: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of a single nonzero class. Runs are split at `text_offsets`."""
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    is_nonzero = classes != 0
    return (
        np.flatnonzero(is_boundary[:-1] & is_nonzero),
        np.flatnonzero(is_boundary[1:] & is_nonzero) + 1,
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    block_indices = concat_ranges(0, block_counts)
    blocks = sliding_windows[np.repeat(starts, block_counts) + (block_indices << 3)]
    # Shift each span's last block to discard the bytes past the end of the span.
    blocks[offsets[1:] - 1] <<= ((-lengths & 7) << 3).astype(np.uint64)
    salts = splitmix64(np.arange(block_counts.max(initial=0)))
    return row_sums(
        splitmix64(blocks ^ salts[block_indices]), offsets
    ) + lengths.astype(np.uint64)
