"""Test language identification: n-gram features against brute force, held-out accuracy, and edge cases."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from sirenhouse.llm.language import (
    FtrlConfig,
    identify_language,
    keep_identified,
    ngram_counts,
    train_language_model,
)
from sirenhouse.llm.queries import in_fold, read_table
from tests.building import collect_sorted
from tests.llm.building import make_documents_df, edge_case_rows, random_words, table


@pytest.fixture(scope="module")
def corpus(spark, samples):
    return read_table(spark, str(samples / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(
        corpus.filter(~in_fold(2, 4)), examples_per_language=200
    )


@pytest.mark.parametrize("window", [3, 1000])
def test_ngrams_are_counted_within_each_text(monkeypatch, window):
    monkeypatch.setattr("sirenhouse.llm.language.CHUNK_BYTES", window)
    texts = [
        "Ab ab, AB!",
        "",
        "12 ?",
        "é",
        "नमस्ते दुनिया",
        "\N{COMBINING ACUTE ACCENT}",
        "aaaaaa",
    ]
    _, counts, offsets = ngram_counts(pa.array(texts))
    for text, actual in zip(texts, np.split(counts, offsets[1:-1])):
        normalized = (
            f" {' '.join(re.sub('[0-9,!?]', ' ', text.lower()).split())} "
            if any(map(str.isalpha, text))
            else ""
        )
        expected = Counter(
            normalized[start : start + size]
            for size in range(1, 5)
            for start in range(len(normalized) - size + 1)
        )
        assert sorted(actual) == sorted(expected.values())


def test_held_out_texts_are_identified_with_calibrated_scores(corpus, model):
    predictions_df = identify_language(corpus.filter(in_fold(2, 4)), model)
    is_correct = col("lang_pred") == col("lang")
    accuracy, confidence = predictions_df.agg(
        avg(is_correct.cast("int")), avg("score")
    ).first()
    assert accuracy > 0.98
    assert confidence == pytest.approx(accuracy, abs=0.03)
    assert model.temperature != 1


def test_l1_penalty_keeps_weak_feature_weights_at_zero():
    ftrl = FtrlConfig(l1=0.5)
    state = np.zeros((2, 3, 2), np.float32)
    for label in [0, 1] * 50:
        ftrl.learn(state, np.array([label, 2]), np.array([1.0, 0.1], np.float32), label)
    assert np.sign(ftrl.weights(*state)).tolist() == [[1, -1], [-1, 1], [0, 0]]


def test_texts_without_letters_are_undetermined_and_all_rows_are_kept(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 34"), (2, "The and of that with from.")]
    actual = collect_sorted(
        identify_language(make_documents_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(rows)
    assert [row for row in actual if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (-3, -2, -1, 1)
    ]
    assert all(0.25 <= score <= 1 for _, language, score in actual if language != "und")


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, model):
    source_df = make_documents_df(
        spark,
        [
            (1, "The and of that with from."),
            (2, "Und der die das nicht."),
            (3, "123"),
            (4, None),
        ],
    )
    assert collect_sorted(keep_identified(source_df, model), "doc_id", "score") == [
        (1, "extra"),
        (2, "extra"),
    ]
    assert collect_sorted(
        keep_identified(source_df, model, wanted=["de"]), "doc_id"
    ) == [(2,)]


def test_trains_on_one_example_per_language(spark):
    rng = random.Random(1)
    syllables_by_lang = {"aa": "ka lo mi", "bb": "да не ко"}
    rows = [
        (" ".join(random_words(rng, 30, syllables)), lang)
        for lang, syllables in syllables_by_lang.items()
    ]
    rows += [(None, "cc"), ("x", None)]
    model = train_language_model(table(spark, rows, text=pa.string(), lang=pa.string()))
    assert model.languages == ["aa", "bb"]
    assert model.predict(pa.array(["milo kaka", "кода нене"])).field(
        "lang"
    ).to_pylist() == ["aa", "bb"]


def test_empty_training_set_predicts_undetermined_and_keeps_nonempty_text(spark):
    model = train_language_model(table(spark, [], text=pa.string(), lang=pa.string()))
    source_df = make_documents_df(spark, [(1, "some words"), (2, "")])
    assert (
        collect_sorted(identify_language(source_df, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted(keep_identified(source_df, model), "doc_id") == [(1,)]
    assert identify_language(make_documents_df(spark, []), model).isEmpty()
