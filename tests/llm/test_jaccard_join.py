"""Check the metric-space similarity join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from sirenhouse.llm import jaccard_join as join
from sirenhouse.llm.jaccard_join import jaccard_join, keep_one_per_group
from tests.building import collect_sorted
from tests.llm.building import make_documents_df, edge_case_rows, random_words


def brute_force_jaccard_join(rows, threshold_percent=75):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    components = [{node} for node in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update((left, right))
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    component_ids = [
        min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        for component in components
    ]
    return Counter(
        (doc_id, len(shingle_sets[node]), component_ids[node], degrees[node])
        for node, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", f"typo{rng.random()}"])
    return words


def mixed_corpus(rng):
    """Generate near-duplicates of varying similarity, a sliding-window chain, and texts built from shared passages."""
    base_words = random_words(rng, 120)
    long_doc = random_words(rng, 700)
    passages = [random_words(rng, 25) for _ in range(5)]
    texts = [apply_random_edits(rng, base_words, rng.randrange(8)) for _ in range(170)]
    texts += [long_doc[start : start + 100] for start in range(0, 600, 3)]
    texts += [
        sum(
            rng.sample(passages, rng.randint(1, 4)), random_words(rng, rng.randrange(6))
        )
        for _ in range(120)
    ]
    texts += [random_words(rng, rng.randint(1, 60)) for _ in range(40)]
    texts += rng.choices(texts, k=60) + [base_words] * 200
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_finds_each_similar_pair_once_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("sirenhouse.llm.shingles.CHUNK_BYTES", 40_000)
    # A Jaccard similarity of 3/4 is exactly at the threshold; 3/5 is below it.
    boundary_texts = [
        "a b c d e f g",
        "A\tb  c\nd e f g H",
        "p q r s t u v",
        "p q r s t u v w x",
    ]
    short_texts = [
        "É",
        "é",
        "one two",
        "ONE two",
        "two one",
        "one\N{NO-BREAK SPACE}two",
        "x " * 5,
        "x " * 50,
    ]
    rows = (
        mixed_corpus(random.Random(1))
        + edge_case_rows()
        + list(enumerate(boundary_texts + short_texts, 5000))
        + [(None, "one two")]
    )
    assert Counter(
        collect_sorted(jaccard_join(make_documents_df(spark, rows)))
    ) == brute_force_jaccard_join(rows)


def test_regions_too_large_for_a_task_are_split_or_tiled(spark, monkeypatch):
    original_split, region_counts = join._split, []

    def split_spy(*args):
        parts, regions_df = original_split(*args)
        region_counts.append(regions_df.count())
        return parts, regions_df

    # A single leader puts the whole corpus in one region, which forces recursive splitting.
    def assign_single_leader(sets_df):
        return sets_df.selectExpr("node", "array(min(node) OVER ()) AS leaders")

    monkeypatch.setattr(join, "_split", split_spy)
    monkeypatch.setattr(join, "_leaders", assign_single_leader)
    monkeypatch.setattr("sirenhouse.llm.regions.LEAF_SETS", 12)
    monkeypatch.setattr("sirenhouse.llm.regions.BLOCK_SETS", 40)
    monkeypatch.setattr("sirenhouse.llm.regions.BLOCK_ATOMS", 50)
    rng = random.Random(2)
    base_docs = [random_words(rng, 130) for _ in range(3)]
    windows = [
        doc[rng.choice([0, 0, rng.randrange(50)]) :][:80] for doc in base_docs * 90
    ]
    texts = [apply_random_edits(rng, words, rng.randrange(3)) for words in windows]
    rows = list(
        enumerate(" ".join([*words, f"end{rng.randrange(40)}"]) for words in texts)
    )
    assert Counter(
        collect_sorted(jaccard_join(make_documents_df(spark, rows), task_load=2000))
    ) == brute_force_jaccard_join(rows)
    assert region_counts[0] == 1 and region_counts[-1] == 0


@pytest.mark.thorough
@pytest.mark.parametrize("percent", [30, 90, 100])
def test_custom_thresholds_match_brute_force_without_broadcast_joins(
    spark, no_broadcasts, percent
):
    rows = mixed_corpus(random.Random(percent))
    assert Counter(
        collect_sorted(jaccard_join(make_documents_df(spark, rows), percent))
    ) == brute_force_jaccard_join(rows, percent)


def test_deduplication_keeps_min_id_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(3), 50))
    source_df = make_documents_df(
        spark,
        [
            (7, text),
            (4, text + " more"),
            (None, text),
            (9, "no id at all"),
            *edge_case_rows(),
        ],
    )
    deduplicated_df = keep_one_per_group(source_df)
    assert deduplicated_df.columns == source_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "key") == [
        (doc_id, "extra") for doc_id in (-5, -5, -4, -3, -2, -1, 4, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()
