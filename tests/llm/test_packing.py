"""Test both sequence packing strategies against brute force and by reconstructing every document."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sirenhouse.llm.best_fit import best_fit_decreasing
from sirenhouse.llm.packed_output import (
    to_matrices,
    build_packed_sequences,
    write_sequences,
)
from sirenhouse.llm.pieces import split_into_chunks
from sirenhouse.llm.swap_packing import improve_by_swaps, pack_by_swaps
from tests.building import collect_sorted
from tests.llm.building import (
    make_documents_df,
    edge_case_rows,
    random_words,
    table,
    with_conflicting_columns,
)

CAPACITY = 64


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    boundary_texts = [" a" * num_tokens for num_tokens in (62, 63, 64, 127, 128)]
    texts = boundary_texts + [
        " ".join(random_words(rng, rng.randrange(40))) for _ in range(200)
    ]
    return [*enumerate(texts), *edge_case_rows()]


def expected_chunks(rows, tokenizer, end_id):
    chunks = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "").ids, end_id]
        boundaries = [0, *reversed(range(len(ids), 0, -CAPACITY))]
        chunks.update(
            (doc_id, start, tuple(ids[start:end]))
            for start, end in pairwise(boundaries)
        )
    return chunks


def bin_totals(bins, sizes):
    return [sum(sizes[item] for item in items) for items in bins]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_tree_search_matches_linear_scan(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=300)
    expected = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in expected if load + size <= capacity), default=0
        )
        if best_load:
            expected.remove(best_load)
        expected.append(best_load + size)
    assert sorted(bin_totals(best_fit_decreasing(sizes, capacity), sizes)) == sorted(
        expected
    )


def test_rejects_chunk_larger_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        best_fit_decreasing([3, 9], 8)


def test_swaps_use_fewer_bins_than_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(sizes, 10)) == 3
    assert bin_totals(
        improve_by_swaps(best_fit_decreasing(sizes, 10), sizes, 10), sizes
    ) == [10, 10]


def test_swap_search_converges_to_local_optimum():
    sizes = random.Random(2).choices(range(200, 700), k=150)
    initial_bins = [[item] for item in range(len(sizes))]
    bins = improve_by_swaps(initial_bins, sizes, 1000)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert max(bin_totals(bins, sizes)) <= 1000 and len(bins) < 1.08 * sum(sizes) / 1000

    for (target_bin, target_load), (donor_bin, donor_load) in permutations(
        zip(bins, bin_totals(bins, sizes)), 2
    ):
        for num_out, num_in in (
            [(0, 1), (1, 1), (2, 1), (1, 2)] if target_load > donor_load else []
        ):
            out_sizes, in_sizes = bin_totals(
                combinations(target_bin, num_out), sizes
            ), bin_totals(combinations(donor_bin, num_in), sizes)
            assert not any(
                target_load < target_load - out_size + in_size <= 1000
                for out_size in out_sizes
                for in_size in in_sizes
            )


def test_chunks_are_packed_intact_and_contiguously(spark, rows, codec, tokenizer):
    chunks_df = with_conflicting_columns(
        split_into_chunks(make_documents_df(spark, rows), codec, CAPACITY)
    )
    packed_rows = pack_by_swaps(
        chunks_df.selectExpr("*", "'old' AS offset"), CAPACITY, shard_pieces=700
    ).collect()
    actual = Counter(
        (row.doc_id, row.start, tuple(np.frombuffer(row.ids, "<u4")))
        for row in packed_rows
    )
    assert actual == expected_chunks(rows, tokenizer, 0)
    for row in packed_rows:
        assert (row.piece, row.length, row.row) == (
            -(-row.start // CAPACITY),
            len(row.ids) / 4,
            "extra",
        )

    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, total = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and total <= CAPACITY
    assert len(sequences) < sum(row.length for row in packed_rows) / CAPACITY + 20


def test_null_and_zero_length_chunks_are_not_assigned_to_sequences(spark, codec):
    chunks_df = table(spark, [(None,), (0,), (5,)], length=pa.int64())
    assert collect_sorted(pack_by_swaps(chunks_df)) == [
        (None, None, None),
        (0, None, None),
        (5, 0, 0),
    ]
    assert pack_by_swaps(
        split_into_chunks(make_documents_df(spark, []), codec)
    ).isEmpty()


@pytest.mark.parametrize("end_id, id_type", [(50256, np.uint16), (70_000, np.uint32)])
def test_written_matrices_round_trip_every_document(
    spark, rows, codec, tokenizer, tmp_path, end_id, id_type
):
    sequences_df = build_packed_sequences(
        make_documents_df(spark, rows), codec, end_id, CAPACITY, window_tokens=2000
    )
    written_df = write_sequences(sequences_df, str(tmp_path / "out"))
    assert written_df.count() == written_df.select("sequence_id").distinct().count()

    actual = Counter()
    for shard in map(pq.read_table, (tmp_path / "out").glob("*.parquet")):
        matrices = to_matrices(shard)
        assert (matrices.input_ids.shape, matrices.input_ids.dtype) == (
            (len(shard), CAPACITY),
            id_type,
        )
        for ids, positions, cu_seqlens, doc_ids, starts in zip(
            *matrices, shard["doc_ids"], shard["starts"]
        ):
            segments = [tuple(ids[start:end]) for start, end in pairwise(cu_seqlens)]
            actual.update(zip(doc_ids.as_py(), starts.as_py(), segments, strict=True))
            padding = CAPACITY - cu_seqlens[-1]
            assert (
                positions.tolist()
                == [pos for segment in segments for pos in range(len(segment))]
                + [0] * padding
            )
            assert ids[cu_seqlens[-1] :].tolist() == [end_id] * padding
    assert actual == expected_chunks(rows, tokenizer, end_id)


@pytest.mark.parametrize("with_ids", [True, False], ids=["own ids", "equal rows"])
def test_packs_short_and_long_documents_together_across_partitions(
    spark, codec, with_ids
):
    text_expr = "repeat(' a', IF(id < 1000, 34, 28)) AS text"
    clustered_df = spark.range(2000, numPartitions=2).selectExpr(
        f"IF({with_ids}, id, NULL) AS doc_id", text_expr
    )
    cu_seqlens = [
        row.cu_seqlens
        for row in build_packed_sequences(
            clustered_df, codec, 0, CAPACITY, window_tokens=16_000
        ).collect()
    ]
    assert (
        sum(row[-1] for row in cu_seqlens) == 1000 * CAPACITY and len(cu_seqlens) < 1050
    )


def test_sequences_are_independent_of_row_order_and_partitioning(spark, codec):
    docs_df = spark.range(500, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(' a', int(id / 5)) AS text"
    )
    single_partition_rows, multi_partition_rows = (
        build_packed_sequences(input_df, codec, 0, CAPACITY, window_tokens=5000)
        .orderBy("sequence_id")
        .collect()
        for input_df in (docs_df, docs_df.repartition(3))
    )
    assert single_partition_rows == multi_partition_rows


def test_empty_input_returns_no_sequences(spark, codec, tmp_path):
    assert write_sequences(
        build_packed_sequences(make_documents_df(spark, []), codec, 0),
        str(tmp_path / "out"),
    ).isEmpty()
