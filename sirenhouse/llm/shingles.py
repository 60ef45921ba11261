"""Compress word shingle sets while preserving their pairwise Jaccard distances.

Shingles that occur in exactly the same documents are interchangeable, so they are merged into one weighted *atom*.
Text shared by two near-duplicates becomes a single atom regardless of its length, and shingles unique to one document
are only counted. Each document reduces to a few atoms, which downstream stages shuffle instead of the full text.

This requires one pass over the texts and one shuffle of 64-bit shingle hashes:

1. Each chunk of documents computes its local atoms and hash-partitions its distinct shingles into buckets. Even a
   shingle that occurs in a third of the corpus is emitted only once per chunk.
2. Each bucket matches local atoms across chunks by shingle and emits the matches for each chunk.
3. Each chunk assembles the atom profiles of its documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, xxhash64

from sirenhouse.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    row_sums,
    runs,
    chunk_text_batches,
    unpack_binary,
)
from sirenhouse.llm.text import class_runs, span_hashes, sanitize_text

CHUNK_BYTES = 4 * 2**20
# Approximate input text size per bucket, equivalent to about two million shingles of prose.
BUCKET_TEXT_BYTES = 12 * 2**20
MIN_BUCKETS = 32
# Buckets are processed in sub-buckets of about this many shingles, since matching uses over 100 bytes per shingle.
PART_SHINGLES = 2**17

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
MEMBERS_TYPE = f"array<struct<key: {KEY_TYPE}, size: long, local_atoms: binary>>"
# Maps `weight` shingles of a chunk's `local_atom` to a global `atom` whose document frequency is `holders`.
SHARED_ATOM_DTYPE = np.dtype(
    [("local_atom", "<u4"), ("weight", "<u4"), ("atom", "<i8"), ("holders", "<i8")]
)


def document_key() -> Column:
    """Return a composite key that distinguishes documents even when doc_id is null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def build_shingle_profiles(
    documents_df: DataFrame, shingle_size: int, min_shared_percent: int
) -> DataFrame:
    """Return one row per document with a unique `row` ID, its `key`, and the `size` and atoms of its shingle set.

    Each set is treated as sorted by ascending document frequency. `atoms` follows that order, `starts` holds each
    atom's offset, and `holders` holds its document frequency. Identical sets have the same `digest`. A document that
    shares less than `min_shared_percent` of its shingles cannot reach that similarity with any other document, so it
    gets no atoms and a null digest.
    """
    text_bytes = documents_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(MIN_BUCKETS, text_bytes // BUCKET_TEXT_BYTES)

    def bucket_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_idx, chunk in enumerate(chunk_text_batches(batches, CHUNK_BYTES)):
            yield from _bucket_shingles(
                chunk,
                TaskContext.get().partitionId() << 20 | chunk_idx,
                shingle_size,
                num_buckets,
            )

    # Sort so that a retried task builds the same chunks regardless of input row order.
    texts_df = documents_df.select(
        document_key().alias("key"), sanitize_text().alias("text")
    ).sortWithinPartitions("key")
    bucketed_df = texts_df.mapInArrow(
        bucket_partition,
        f"bucket long, chunk long, shingles binary, local_atoms binary, holders binary, members {MEMBERS_TYPE}",
    )
    matches_df = bucketed_df.groupBy("bucket").applyInArrow(
        _find_shared_shingles, f"chunk long, shares binary, members {MEMBERS_TYPE}"
    )
    return matches_df.groupBy("chunk").applyInArrow(
        lambda chunk: _assemble_profiles(chunk, min_shared_percent),
        f"row long, key {KEY_TYPE}, size long, digest binary, "
        "atoms array<long>, starts array<int>, holders array<long>",
    )


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle of `shingle_size` words. A shorter text is one shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    data, byte_offsets = unpack_binary(pc.ascii_lower(texts))
    starts, ends = class_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), byte_offsets
    )
    word_offsets = np.searchsorted(starts, byte_offsets)
    word_counts = np.diff(word_offsets)

    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    padded_offsets = word_offsets + np.arange(len(word_offsets)) * (shingle_size - 1)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = span_hashes(
        data, starts, ends
    )
    hashes = word_hashes
    for shift in range(1, shingle_size):
        hashes = splitmix64(hashes[:-1]) + word_hashes[shift:]

    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return splitmix64(
        hashes[concat_ranges(padded_offsets[:-1], counts)]
    ), offsets_to_row_indices(lengths_to_offsets(counts))


def _bucket_shingles(
    chunk: pa.RecordBatch, chunk_id: int, shingle_size: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of distinct shingles per bucket, plus a row of document metadata in a dedicated bucket."""
    hashes, doc_indices = shingle_hashes(chunk["text"], shingle_size)
    shingles, shingle_ids = np.unique(hashes, return_inverse=True)
    shingle_ids, doc_indices = _distinct_pairs(shingle_ids, doc_indices)
    posting_offsets = runs(shingle_ids)
    local_atoms = np.unique(
        row_sums(splitmix64(doc_indices), posting_offsets), return_inverse=True
    )[1]

    sizes = np.bincount(doc_indices, minlength=len(chunk))
    doc_indices, doc_atoms = _distinct_pairs(doc_indices, local_atoms[shingle_ids])
    packed_atoms = pack_binary(
        doc_atoms.astype(np.uint32),
        np.searchsorted(doc_indices, np.arange(len(chunk) + 1)),
    )
    members = pa.StructArray.from_arrays(
        [chunk["key"], sizes, packed_atoms], ["key", "size", "local_atoms"]
    )
    members = to_list_array(members, np.array([0, len(chunk)]))

    bucket_ids = (shingles % np.uint64(num_buckets)).astype(np.int64)
    order = np.argsort(bucket_ids << 32 | local_atoms)
    bucket_offsets = runs(bucket_ids[order])
    columns = {
        "shingles": shingles,
        "local_atoms": local_atoms.astype(np.uint32),
        "holders": np.diff(posting_offsets).astype(np.uint16),
    }
    yield pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_offsets[:-1]]],
            "chunk": np.full(len(bucket_offsets) - 1, chunk_id),
            **{
                name: pack_binary(values[order], bucket_offsets)
                for name, values in columns.items()
            },
            "members": pa.nulls(len(bucket_offsets) - 1, members.type),
        }
    )
    yield pa.record_batch(
        {
            "bucket": [-1 - chunk_id],
            "chunk": [chunk_id],
            **dict.fromkeys(columns, [b""]),
            "members": members,
        }
    )


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(major << 32 | minor)
    pairs = pairs[runs(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Return each chunk's atom mappings for shingles in multiple documents. Document metadata rows pass through."""
    if bucket["bucket"][0].as_py() < 0:
        return pa.table(
            {"chunk": bucket["chunk"], "shares": [b""], "members": bucket["members"]}
        )

    shingles, offsets = unpack_binary(bucket["shingles"], np.uint64)
    local_atoms = unpack_binary(bucket["local_atoms"], np.uint32)[0]
    local_doc_freqs = unpack_binary(bucket["holders"], np.uint16)[0]

    def match_sub_bucket(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = indices[np.argsort(shingles[indices])]
        shingle_offsets = runs(shingles[order])
        doc_freqs = row_sums(local_doc_freqs[order].astype(np.int64), shingle_offsets)
        shared_indices = np.flatnonzero(doc_freqs > 1)
        chunk_counts = (
            shingle_offsets[shared_indices + 1] - shingle_offsets[shared_indices]
        )
        entries = order[concat_ranges(shingle_offsets[shared_indices], chunk_counts)]

        chunk_ids = np.asarray(bucket["chunk"])[
            np.searchsorted(offsets, entries, "right") - 1
        ]
        shared_atoms = np.ones(len(entries), SHARED_ATOM_DTYPE)
        shared_atoms["local_atom"] = local_atoms[entries]
        shared_atoms["holders"] = np.repeat(doc_freqs[shared_indices], chunk_counts)
        # Two shingles occur in the same documents if they belong to the same local atom in every chunk.
        atoms = row_sums(
            splitmix64(splitmix64(chunk_ids) + shared_atoms["local_atom"]),
            lengths_to_offsets(chunk_counts),
        )
        shared_atoms["atom"] = np.repeat(atoms.view(np.int64), chunk_counts)
        return _aggregate_shared_atoms(chunk_ids, shared_atoms)

    # Buckets are assigned by the modulo of the full hash, so use only 16 of its bits to assign sub-buckets.
    num_sub_buckets = len(shingles) // PART_SHINGLES + 1
    sub_bucket_ids = shingles.view(np.uint16)[2::4] % num_sub_buckets
    matches = [
        match_sub_bucket(np.flatnonzero(sub_bucket_ids == i))
        for i in range(num_sub_buckets)
    ]
    chunk_ids, shared_atoms = _aggregate_shared_atoms(
        *map(np.concatenate, zip(*matches))
    )
    chunk_offsets = runs(chunk_ids)
    members = pa.nulls(len(chunk_offsets) - 1, bucket["members"].type)
    return pa.table(
        {
            "chunk": chunk_ids[chunk_offsets[:-1]],
            "shares": pack_binary(shared_atoms, chunk_offsets),
            "members": members,
        }
    )


def _aggregate_shared_atoms(
    chunk_ids: np.ndarray, shared_atoms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum weights by (chunk, local atom, atom) and return the records sorted by that key."""
    order = np.lexsort((shared_atoms["atom"], shared_atoms["local_atom"], chunk_ids))
    chunk_ids = chunk_ids[order]
    shared_atoms = shared_atoms[order]
    group_offsets = runs(chunk_ids, shared_atoms["local_atom"], shared_atoms["atom"])
    aggregated = shared_atoms[group_offsets[:-1]]
    aggregated["weight"] = row_sums(shared_atoms["weight"], group_offsets)
    return chunk_ids[group_offsets[:-1]], aggregated


def _assemble_profiles(chunk: pa.Table, min_shared_percent: int) -> pa.Table:
    members = pc.list_flatten(chunk["members"]).combine_chunks()
    sizes = np.asarray(members.field("size"))
    doc_atoms, doc_offsets = unpack_binary(members.field("local_atoms"), np.uint32)
    shared_atoms = unpack_binary(chunk["shares"], SHARED_ATOM_DTYPE)[0]
    shared_atoms = _aggregate_shared_atoms(
        np.zeros(len(shared_atoms), np.int8), shared_atoms
    )[1]

    match_starts, match_ends = (
        np.searchsorted(shared_atoms["local_atom"], doc_atoms, side)
        for side in ("left", "right")
    )
    cumulative_weights = lengths_to_offsets(shared_atoms["weight"])
    shared_counts = row_sums(
        cumulative_weights[match_ends] - cumulative_weights[match_starts], doc_offsets
    )

    profiles = [shared_atoms[:0]] * len(members)
    digests = [None] * len(members)
    row_ids = chunk["chunk"][0].as_py() << 16 | np.arange(len(members))
    for doc_idx in np.flatnonzero(
        (100 * shared_counts >= min_shared_percent * sizes) & (sizes > 0)
    ):
        doc_slice = slice(doc_offsets[doc_idx], doc_offsets[doc_idx + 1])
        profile = shared_atoms[
            concat_ranges(
                match_starts[doc_slice], match_ends[doc_slice] - match_starts[doc_slice]
            )
        ]
        profiles[doc_idx] = profile = profile[
            np.lexsort((profile["atom"], profile["holders"]))
        ]
        unique_suffix = (
            row_ids[doc_idx].tobytes()
            if shared_counts[doc_idx] < sizes[doc_idx]
            else b""
        )
        digests[doc_idx] = hashlib.blake2b(
            profile["atom"].tobytes() + unique_suffix, digest_size=16
        ).digest()

    offsets = lengths_to_offsets([len(profile) for profile in profiles])
    flat_profiles = np.concatenate(profiles)
    doc_indices = offsets_to_row_indices(offsets)
    shingle_offsets = lengths_to_offsets(flat_profiles["weight"])
    starts = sizes[doc_indices] - (
        shingle_offsets[offsets[doc_indices + 1]] - shingle_offsets[:-1]
    )
    return pa.table(
        {
            "row": row_ids,
            "key": members.field("key"),
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "atoms": to_list_array(flat_profiles["atom"].copy(), offsets),
            "starts": to_list_array(starts.astype(np.int32), offsets),
            "holders": to_list_array(flat_profiles["holders"].copy(), offsets),
        }
    )
