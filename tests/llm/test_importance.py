"""Check importance weights against exact n-gram counts and verify the sampling distribution. All texts are synthetic."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from sirenhouse.llm.importance import fit_log_ratios, hashed_ngrams, resample
from tests.building import collect_sorted
from tests.llm.building import make_documents_df, edge_case_rows

BUCKETS = 2**18


def ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text or "")
    return [*tokens, *pairwise([None, *tokens])]


def test_log_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    texts = [
        "a fine día, a fine day",
        "BUY now!!! BUY",
        "a day 2day",
        None,
        "",
        "a fine día, a fine day",
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "is_target", when(col("doc_id") % 2 == 0, True)
    )
    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (texts, texts[::2])
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + BUCKETS)
        return math.log(
            (target_counts[ngram] + BUCKETS * raw_prob)
            / (target_counts.total() + BUCKETS)
            / raw_prob
        )

    actual = collect_sorted(
        resample(docs_df, fit_log_ratios(docs_df, buckets=BUCKETS), 2),
        "doc_id",
        "log_weight",
    )
    assert [weight for _, weight in actual] == pytest.approx(
        [sum(map(log_ratio, ngrams(text))) for text in texts]
    )


def test_samples_documents_in_proportion_to_weights(spark):
    log_ratios = np.zeros(BUCKETS)
    log_ratios[hashed_ngrams(pa.array(["good"]), BUCKETS)[0][0]] = math.log(3)
    sampled_df = resample(
        make_documents_df(spark, enumerate(["good", "poor"] * 20_000)), log_ratios, 1000
    ).filter("selected")
    count, good_fraction = sampled_df.agg(
        F.count("*"), avg(1 - col("doc_id") % 2)
    ).first()
    assert (count, good_fraction) == (1000, pytest.approx(0.75, abs=0.04))


def test_samples_exactly_k_edge_case_rows_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    log_ratios = fit_log_ratios(docs_df.withColumn("is_target", lit(False)))
    assert log_ratios == pytest.approx(0)
    sampled_dfs = (
        resample(docs_df.repartition(num_partitions), log_ratios, 3)
        for num_partitions in (1, 5)
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted(df, "draw", "selected", "doc_id") for df in sampled_dfs
    )
    assert single_partition_rows == multi_partition_rows
    assert [row[:2] for row in single_partition_rows] == [
        (draw, draw <= 3) for draw in range(1, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, []).withColumn("is_target", lit(True))
    assert resample(empty_df, fit_log_ratios(empty_df), 5).isEmpty()
