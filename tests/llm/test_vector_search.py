"""Test exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sirenhouse.llm.multi_index import (
    BinaryEncoder,
    SubstringTables,
    build_hash_index,
    search_nearest,
)
from sirenhouse.llm.pivot_search import (
    PivotBlock,
    build_pivot_table,
    far_apart,
    pivot_distances,
    quantize,
    search_exact,
)
from tests.building import collect_sorted
from tests.llm.building import table, with_conflicting_columns

INVALID_VECTORS = [
    (900, None),
    (910, [1.0, None]),
    (920, [math.nan]),
    (930, [-math.inf, 1.0]),
    (None, [1.0]),
]


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )


def make_clustered_vectors(rng, count, width, noise):
    return rng.normal(size=(12, width))[
        rng.integers(12, size=count)
    ] + noise * rng.normal(size=(count, width))


def brute_force_top_k(scores, query_stride):
    """Return the top five neighbours of every `query_stride`-th row, in the search output format."""
    return [
        (query_id, rank, neighbour_id, scores[query_id, neighbour_id])
        for query_id in range(0, len(scores), query_stride)
        for rank, neighbour_id in enumerate(
            [i for i in np.argsort(-scores[query_id], kind="stable") if i != query_id][
                :5
            ],
            1,
        )
    ]


def test_exact_search_handles_ties_and_variable_length_vectors_across_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = make_clustered_vectors(rng, 400, 8, 0.1) * rng.uniform(0.1, 3, (400, 1))
    matrix[100:230], matrix[10], matrix[20, 3:], matrix[30:32] = (
        matrix[0],
        0,
        0,
        1e6 + matrix[30:32],
    )
    rows = [
        (vec_id, np.trim_zeros(vector, "b").tolist())
        for vec_id, vector in enumerate(matrix)
    ]
    quantized_df = quantize(
        make_vectors_df(spark, rows + INVALID_VECTORS + [(940, [1e300])])
    )
    result_df = search_exact(
        build_pivot_table(quantized_df, 16, 50),
        quantized_df.filter("vec_id % 5 = 0"),
        5,
        block_rows=50,
    )
    quantized_matrix = np.floor(256 * matrix).astype(np.int64)
    assert collect_sorted(result_df) == brute_force_top_k(
        quantized_matrix @ quantized_matrix.T, 5
    )


def test_pivot_bounds_prune_most_candidates_for_clustered_vectors():
    matrix = np.floor(
        256 * make_clustered_vectors(np.random.default_rng(2), 5000, 16, 0.02)
    )
    distances = pivot_distances(matrix, far_apart(matrix[:500], 32))
    block = PivotBlock(np.arange(len(matrix)), matrix, distances)
    for query_id in range(20):
        scores = np.delete(matrix @ matrix[query_id], query_id)
        assert (
            block.search(
                query_id, matrix[query_id], distances[query_id], 5
            ).scores.tolist()
            == sorted(scores)[:-6:-1]
        )
    assert block.scored < 0.2 * 20 * len(matrix)


@pytest.mark.parametrize("count", [1, 40, 3000])
def test_probing_retrieves_all_codes_at_each_hamming_distance(count):
    codes = np.random.default_rng(count).integers(2**64, size=count, dtype=np.uint64)
    codes[1:20] = codes[0] ^ codes[1:20] >> np.uint64(57)
    for query in (codes[0], ~codes[0]):
        for radius, indices in SubstringTables(codes).shells(query):
            assert (
                indices.tolist()
                == np.flatnonzero(np.bitwise_count(codes ^ query) == radius).tolist()
            )


def test_learned_rotation_has_lower_quantization_error_than_random_rotation(
    monkeypatch,
):
    sample = make_clustered_vectors(np.random.default_rng(3), 500, 100, 0.5)
    trained_encoder = BinaryEncoder(sample)
    monkeypatch.setattr("sirenhouse.llm.multi_index.ROTATION_STEPS", 0)
    assert (
        np.abs(trained_encoder.rotate(sample)).sum()
        > 1.1 * np.abs(BinaryEncoder(sample).rotate(sample)).sum()
    )


@pytest.mark.parametrize(
    "width, noise, shift",
    [(64, 100, 0), (150, 0.3, 2)],
    ids=["formless", "clustered in a cone"],
)
def test_hash_search_reaches_90_percent_recall_with_exact_cosine_scores(
    spark, width, noise, shift
):
    matrix = make_clustered_vectors(np.random.default_rng(4), 800, width, noise) + shift
    df = make_vectors_df(
        spark, [*enumerate(matrix.tolist()), *INVALID_VECTORS, (940, [0.0] * width)]
    )
    actual = collect_sorted(
        search_nearest(
            build_hash_index(df, 300), df.filter("vec_id % 10 = 0"), 5, block_rows=500
        )
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    expected = brute_force_top_k(cosines, 10)

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [score for *_, score in actual] == pytest.approx(
        [cosines[row[0], row[2]] for row in actual], abs=1e-14
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_returns_all_candidates_including_ties_and_duplicates_when_fewer_than_k(spark):
    df = make_vectors_df(
        spark,
        [
            (0, [1.0]),
            (0, [1.0]),
            (3, [-1.0]),
            (2, [4.0, 0.0]),
            (1, [1e-300]),
            (1, [1e-300]),
        ],
    )
    approx_df = search_nearest(build_hash_index(df), df.filter("vec_id = 0"), 5)
    assert collect_sorted(approx_df) == [
        (0, 1, 1, 1.0),
        (0, 2, 1, 1.0),
        (0, 3, 2, 1.0),
        (0, 4, 3, -1.0),
    ]
    exact_df = search_exact(
        build_pivot_table(quantize(df)), quantize(df.filter("vec_id = 0")), 5
    )
    assert collect_sorted(exact_df) == [
        (0, 1, 2, 262144),
        (0, 2, 1, 0),
        (0, 3, 1, 0),
        (0, 4, 3, -65536),
    ]


def test_empty_input_returns_no_rows(spark):
    df = make_vectors_df(spark, [])
    assert search_nearest(build_hash_index(df), df, 5).isEmpty()
    assert search_exact(build_pivot_table(quantize(df)), quantize(df), 5).isEmpty()
