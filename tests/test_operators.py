"""Test the generic operators against brute-force Python reference implementations."""

import math
import random
import threading
from collections import Counter
from datetime import date
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sha1,
    spark_partition_id,
    when,
)

from sirenhouse.operators.components import connected_components
from sirenhouse.operators.dedupe import keep_first, exclude_existing_keys
from sirenhouse.operators.edits import nearest_within_one_edit
from sirenhouse.operators.joins import join_lookup
from sirenhouse.operators.ordering import (
    exact_quantiles,
    integer_block,
    running_total,
    with_surrogate_keys,
    with_position,
)
from sirenhouse.operators.parallel import run_concurrently
from sirenhouse.operators.sizes import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    ensure_parallelism,
    estimate_size_bytes,
)
from sirenhouse.operators.spans import IdRange
from sirenhouse.operators.versions import OPEN_END, OPEN_START, rebuild_scd2_versions
from sirenhouse.scratch import materialize
from tests.building import make_df, collect_sorted


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, no_broadcasts, rng, how):
    keys = [rng.choice([7, None, rng.randrange(500)]) for _ in range(9000)]
    df = make_df(spark, key=keys, row_id=range(len(keys)))
    lookup_df = make_df(spark, key=[None, *range(1, 600, 2)], label=range(301))
    assert collect_sorted(
        join_lookup(df, lookup_df, ["key"], ["row_id"], how)
    ) == collect_sorted(df.join(lookup_df, "key", how))


def test_lookup_balances_skewed_key_across_partitions(spark, no_broadcasts, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(300_000).withColumn(
        "key", when(col("id") < 100_000, 0).otherwise(col("id"))
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"], ["id"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(spark_partition_id())
        .agg(F.count("count"))
        .collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 1.3 * 300_000 / 8


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side and int"):
        join_lookup(
            spark.range(3), spark.range(3).select(col("id").cast("int")), ["id"], ["id"]
        )


def test_broadcast_check_measures_uncompressed_text_size(spark, configure):
    df = materialize(
        spark.range(2000).select(concat(repeat(lit("ache "), 200), "id").alias("text"))
    )
    assert fits_broadcast(df)
    configure(BROADCAST_LIMIT_SETTING, 9 * estimate_size_bytes(df))
    assert not fits_broadcast(df)


def test_small_file_with_long_strings_is_not_broadcast(spark):
    df = materialize(
        spark.range(2000, numPartitions=1).withColumn(
            "text", repeat(lit("ache "), 8000)
        )
    )
    assert estimate_size_bytes(df) < 200_000
    assert not fits_broadcast(df)


def test_scan_is_repartitioned_only_when_most_cores_would_be_idle(spark):
    def make_materialized_df(num_files):
        return materialize(
            spark.range(100_000, numPartitions=num_files).withColumn(
                "text", sha1(F.hex("id"))
            )
        )

    cores = spark.sparkContext.defaultParallelism
    single_file_df = make_materialized_df(1)
    multi_file_df = make_materialized_df(cores)
    assert ensure_parallelism(multi_file_df, "id") is multi_file_df
    partitions = (
        ensure_parallelism(single_file_df, "id")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (len(partitions), sum(count for _, count in partitions)) == (
        cores if cores >= 4 else 1,
        100_000,
    )


def test_deduplicates_and_excludes_existing_keys(spark, rng):
    keys = [rng.choice(["hot", f"k{rng.randrange(50)}"]) for _ in range(400)]
    existing_keys = [f"k{i}" for i in range(25)] * 3
    deduped_df = keep_first(
        make_df(spark, key=keys, row_id=range(len(keys))), ["key"], "row_id"
    )
    expected = sorted((key, keys.index(key)) for key in set(keys) - set(existing_keys))
    assert (
        collect_sorted(
            exclude_existing_keys(
                deduped_df, make_df(spark, key=existing_keys), ["key"]
            )
        )
        == expected
    )


def test_positions_are_consecutive_regardless_of_id_distribution(spark, rng):
    ids = [*range(300), *(rng.randrange(-(2**62), 2**62) for _ in range(300))]
    rng.shuffle(ids)
    assert collect_sorted(
        with_position(make_df(spark, id=ids), "id"), "position", "id"
    ) == list(enumerate(sorted(ids), start=1))


def test_weighted_positions_match_cumulative_sum(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    weights = [i % 4 for i in range(50)]
    positions_df = with_position(
        make_df(spark, id=range(50), rows=weights), "id", weight="rows"
    )
    assert collect_sorted(positions_df, "id", "position") == list(
        enumerate(accumulate(weights))
    )


def test_id_range_splits_by_row_count(spark, monkeypatch):
    monkeypatch.setattr("sirenhouse.operators.spans.SPANS_PER_FETCH", 2)
    df = make_df(spark, id=[5, 6, 900, 901, 10**12])
    id_ranges = list(IdRange.of(df, "id").split(df, 2))
    assert id_ranges == [
        IdRange("id", 5, 6, 2),
        IdRange("id", 900, 901, 2),
        IdRange("id", 10**12, 10**12, 1),
    ]
    assert IdRange.of(df.limit(0), "id").cut(df).isEmpty()


def test_running_total_carries_across_blocks_and_includes_ties(spark, rng):
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.randrange(-20, 20) * 100_000,
            rng.randrange(5),
        )
        for _ in range(300)
    ]
    groups, sort_keys, values = zip(*rows)
    totals_df = running_total(
        make_df(spark, g=groups, at=sort_keys, n=values),
        ["g"],
        "at",
        integer_block("at"),
        "n",
    )
    expected = [
        (
            g,
            at,
            sum(n for g2, at2, n in rows if g2 == g and at2 <= at),
            sum(n for g2, _, n in rows if g2 == g),
        )
        for g, at, _ in rows
    ]
    assert Counter(collect_sorted(totals_df, "g", "at", "running", "total")) == Counter(
        expected
    )


def test_quantiles_are_exact(spark, rng):
    samples = {
        size: [rng.choice([3, rng.randrange(-(2**31), 2**31)]) for _ in range(size)]
        for size in (1, 2, 10, 777)
    }
    counts = Counter(
        (size, value) for size, values in samples.items() for value in values
    )
    histogram_df = make_df(
        spark,
        size=[s for s, _ in counts],
        value=[v for _, v in counts],
        weight=counts.values(),
    )
    percentiles = {"least": 0, "median": 50, "p90": 90, "most": 100}
    expected = [
        (
            size,
            *(
                sorted(values)[max(math.ceil(size * percent / 100), 1) - 1]
                for percent in percentiles.values()
            ),
        )
        for size, values in samples.items()
    ]
    assert (
        collect_sorted(exact_quantiles(histogram_df, ["size"], "value", percentiles))
        == expected
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    keys = [
        collect_sorted(
            with_surrogate_keys(
                spark.range(5000).repartition(n), ["id"], "key", above=40
            )
        )
        for n in (1, 7)
    ]
    assert keys[0] == keys[1]
    assert len({key for _, key in keys[0]}) == 5000
    assert min(key for _, key in keys[0]) > 40


def test_connected_components_on_chain_hub_and_random_edges(spark, rng):
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(1000, 1400)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for node, neighbor in edges:
        merged = expected[node] | expected[neighbor]
        expected.update(dict.fromkeys(merged, merged))

    nodes, neighbors = zip(*edges)
    labels_df = connected_components(make_df(spark, node=nodes, other=neighbors))
    actual_df = labels_df.groupBy("component").agg(collect_list("node"))
    assert sorted(sorted(nodes) for _, nodes in actual_df.collect()) == sorted(
        map(sorted, set(expected.values()))
    )


def test_nearest_within_one_edit_matches_brute_force(spark, rng):
    def is_within_one_edit(a, b):
        deletes_a, deletes_b = (
            [text[:i] + text[i + 1 :] for i in range(len(text))] for text in (a, b)
        )
        return (
            a == b
            or a in deletes_b
            or b in deletes_a
            or any(x == y for x, y in zip(deletes_a, deletes_b))
        )

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("a:\N{AMBULANCE}", repeat=length)
    ]
    weights = {
        text: rng.randrange(3)
        for text in rng.sample([text for text in texts if len(text) < 5], 15)
    }
    expected = []
    for text in texts:
        if matches := [
            candidate for candidate in weights if is_within_one_edit(text, candidate)
        ]:
            best_match = min(
                matches, key=lambda candidate: (-weights[candidate], candidate)
            )
            expected.append((text, best_match, weights[best_match]))

    actual_df = nearest_within_one_edit(
        make_df(spark, text=texts),
        make_df(spark, text=weights, weight=weights.values()),
    )
    assert collect_sorted(actual_df) == sorted(expected)


def test_scd2_adds_versions_on_change_and_preserves_keys_of_unchanged_versions(spark):
    jan, feb, mar, apr = (date(2024, month, 1) for month in range(1, 5))
    existing_df = make_df(
        spark,
        unit=["moves"] * 2,
        effective_start=[OPEN_START, feb],
        level=["Y", "A"],
        version_key=[1, 2],
    )
    observations = [
        ("moves", jan, "Z"),
        ("moves", feb, "A"),
        ("moves", mar, None),
        ("moves", apr, "A"),
    ]
    units, days, levels = zip(*observations, ("stays", mar, "B"), ("stays", apr, "B"))
    observed_df = make_df(spark, unit=units, as_of=days, level=levels)
    assert collect_sorted(
        rebuild_scd2_versions(existing_df, observed_df, ["unit"], ["level"])
    ) == [
        ("moves", OPEN_START, date(2024, 1, 31), "Z", False, None),
        ("moves", feb, date(2024, 2, 29), "A", False, 2),
        ("moves", mar, date(2024, 3, 31), None, False, None),
        ("moves", apr, OPEN_END, "A", True, None),
        ("stays", OPEN_START, OPEN_END, "B", True, None),
    ]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise KeyError("first job")

    with pytest.raises(KeyError):
        run_concurrently(
            spark,
            fail,
            lambda: results.append(failure_event.wait(10) and spark.range(3).count()),
        )
    assert results == [3]
