"""Test the string kernel against brute force and the classifier on held-out texts. Texts and insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from sirenhouse.llm.sentences import split_sentences
from sirenhouse.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTH,
    MAX_SKIPS,
    POWER,
    Landmarks,
)
from sirenhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.building import collect_sorted
from tests.llm.building import (
    make_documents_df,
    edge_case_rows,
    random_words,
    table,
    with_conflicting_columns,
)

INSULTS = ["blockhead", "dimwit", "numbskull", "schwachkopf"]


def make_text_with_insults(rng, *insults):
    words = [
        word + rng.choice(["", "", "", "", ",", "."])
        for word in random_words(rng, rng.randint(5, 120))
    ]
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, text=pa.string(), toxic=pa.int32())
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (make_text_with_insults(rng, rng.choice(INSULTS)), 1) for _ in range(60)
    ] + [(make_text_with_insults(rng), 0) for _ in range(300)]
    edge_cases = [
        (None, 1),
        ("", 0),
        ("dimwit", None),
        (make_text_with_insults(rng), 1),
        *[rows[0]] * 200,
    ]
    return train_toxicity_model(
        make_labelled_df(spark, rows + edge_cases), texts_per_label=250
    )


def test_kernel_sums_over_all_common_subsequences():
    def extract_features(word):
        padded_word, weights = f"<{word}>", Counter()
        for indices in combinations(range(len(padded_word)), SUBSEQUENCE_LENGTH):
            if (
                skips := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH
            ) <= MAX_SKIPS:
                weights[tuple(padded_word[i] for i in indices)] += DECAY**skips
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    def compute_kernel(left, right):
        return (
            sum(
                weight * extract_features(right).get(subsequence, 0)
                for subsequence, weight in extract_features(left).items()
            )
            ** POWER
        )

    words = ["dimwit", "dimmwit", "a", "ab", "banananana", "größe"]
    landmarks = ["dimwit", "banana", "große", "ab"]
    expected = [
        [compute_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    assert Landmarks(landmarks).matrix(pa.array(words)) == pytest.approx(
        np.array(expected)
    )


def test_removes_intra_word_separators_and_splits_at_sentence_boundaries():
    texts = [
        "You d.i.m.w.i.t, you! Go\nhome",
        "",
        "x",
        "y d i m",
        "12",
        "dim-wit dimw1t blockhead,numbskull",
    ]
    vocabulary, word_ids, word_offsets, sentence_offsets = split_sentences(
        pa.array(texts)
    )
    sentences = [
        set(vocabulary.take(ids).to_pylist())
        for ids in np.split(word_ids, word_offsets[1:-1])
    ]
    assert np.diff(sentence_offsets).tolist() == [3, 0, 1, 1, 0, 1]
    assert sentences[:3] == [{"you", "dimwit"}, {"go"}, {"home"}]
    assert sentences[3:] == [
        {"x"},
        {"ydim"},
        {"dimwit", "dimwt", "blockhead", "numbskull"},
    ]


def test_splits_unsegmented_text_losslessly_at_character_boundaries():
    text = "x" + "".join(map(chr, range(0x4E00, 0x4E80)))
    words = split_sentences(pa.array([text])).vocabulary.to_pylist()
    assert "".join(words) == text and max(map(len, words)) < 30


def test_classifies_held_out_texts_correctly(model):
    rng = random.Random(2)
    assert (
        min(
            model.scores(
                pa.array(
                    [
                        make_text_with_insults(rng, rng.choice(INSULTS))
                        for _ in range(100)
                    ]
                )
            ).to_pylist()
        )
        > 0.5
    )
    assert (
        max(
            model.scores(
                pa.array([make_text_with_insults(rng) for _ in range(300)])
            ).to_pylist()
        )
        < 0.5
    )


@pytest.mark.parametrize(
    "spelling",
    [
        "DIMWIT!!",
        "d i m w i t",
        "n.u.m.b.s.k.u.l.l",
        "bloockhead",
        "numbskuxll",
        "dim-wit",
    ],
)
def test_detects_obfuscated_insults(model, spelling):
    assert model.scores(pa.array([f"Kalo mira {spelling} tove."]))[0].as_py() > 0.5


def test_scores_every_row_without_truncation(spark, model):
    docs_df = make_documents_df(
        spark, [*edge_case_rows(), (1, edge_case_rows()[3][1] + " blockhead, dimwit")]
    )
    scored_rows = collect_sorted(
        score_toxicity(docs_df, model), "doc_id", "predicted", "score"
    )
    assert [row[:2] for row in scored_rows] == [
        (doc_id, doc_id == 1) for (doc_id,) in collect_sorted(docs_df, "doc_id")
    ]
    assert [score for doc_id, _, score in scored_rows if doc_id in (-1, -2, -3)] == [
        0,
        0,
        0,
    ]
    assert collect_sorted(drop_toxic(docs_df, model)) == collect_sorted(docs_df)[:-1]


def test_trains_on_few_labelled_sentences(spark):
    rng = random.Random(3)
    rows = [
        (" ".join(random_words(rng, 6) + ["dimwit"] * toxic), toxic)
        for toxic in [0, 1] * 5
    ]
    scores = (
        train_toxicity_model(make_labelled_df(spark, rows))
        .scores(pa.array(["ra dimwit sito", "ra sito"]))
        .to_pylist()
    )
    assert scores[0] > 0.5 > scores[1]


@pytest.mark.parametrize(
    "texts_per_label", [3000, 200], ids=["all drawn", "more copies than places"]
)
def test_learns_all_insults_when_near_duplicates_dominate_training_data(
    spark, texts_per_label
):
    rng = random.Random(4)
    # A synthetic toxic post with its own vocabulary, repeated many times with different suffixes.
    toxic_post = " ".join(
        ["dimwit", *random_words(rng, 500, "bru cle dra fro gli ska tre who")]
    )
    rows = [(f"{toxic_post} {' '.join(random_words(rng, 25))}", 1) for _ in range(2000)]
    rows += [(make_text_with_insults(rng, insult), 1) for insult in INSULTS * 15] + [
        (make_text_with_insults(rng), 0) for _ in range(300)
    ]
    model = train_toxicity_model(make_labelled_df(spark, rows), texts_per_label)
    assert (
        min(
            model.scores(
                pa.array(
                    [make_text_with_insults(rng, insult) for insult in INSULTS * 10]
                )
            ).to_pylist()
        )
        > 0.5
    )
    non_toxic_texts = [
        toxic_post.removeprefix("dimwit"),
        *(make_text_with_insults(rng) for _ in range(100)),
    ]
    assert max(model.scores(pa.array(non_toxic_texts)).to_pylist()) < 0.5


def test_learns_hundreds_of_distinct_insults(spark):
    rng = random.Random(5)
    # Synthetic insults, each with a unique prefix.
    insults = [
        "".join([*prefix, *rng.choices("bcdfghjqwxy", k=8)])
        for prefix in product("bcdfgh", repeat=3)
    ]
    rows = [(make_text_with_insults(rng, insult), 1) for insult in insults * 5] + [
        (make_text_with_insults(rng), 0) for _ in range(3000)
    ]
    model = train_toxicity_model(make_labelled_df(spark, rows))
    assert (
        min(
            model.scores(
                pa.array([f"Kalo mira {insult} tove." for insult in insults])
            ).to_pylist()
        )
        > 0.5
    )
    assert (
        max(
            model.scores(
                pa.array([make_text_with_insults(rng) for _ in range(100)])
            ).to_pylist()
        )
        < 0.5
    )


@pytest.mark.parametrize("rows", [[], [("dimwit", 1)]], ids=["no texts", "one label"])
def test_predicts_non_toxic_when_training_data_is_missing_a_class(spark, rows):
    model = train_toxicity_model(make_labelled_df(spark, rows))
    assert collect_sorted(
        score_toxicity(make_documents_df(spark, [(1, "dimwit"), (2, None)]), model),
        "predicted",
    ) == [(0,), (0,)]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
