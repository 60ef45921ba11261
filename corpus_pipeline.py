"""Corpus preprocessing pipeline: language filtering, toxicity filtering, near-duplicate removal and sequence packing.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the directory
containing the documents and labels tables. Every stage except the last returns a subset of `docs` with rows unchanged.

Stages cap the session's Arrow batch size. `run` restores the original setting on exit; a stage called directly leaves
the cap in place because its result is evaluated lazily. Each stage starts by releasing session memory held over from
earlier jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenhouse.llm.jaccard_join import keep_one_per_group
from sirenhouse.llm.language import keep_identified, train_language_model
from sirenhouse.llm.memory import (
    BATCH_BYTES_CONF_KEY,
    get_arrow_batch_limit,
    set_arrow_batch_limit,
    release_session_memory,
)
from sirenhouse.llm.queries import packing_plan, read_table, with_label
from sirenhouse.llm.toxicity import drop_toxic, train_toxicity_model
from sirenhouse.scratch import materialize
from sirenhouse.session import using_settings


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as one of the corpus languages."""
    _begin_stage(spark)
    return keep_identified(docs, train_language_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The model is trained on labelled documents, including those not in `docs`."""
    _begin_stage(spark)
    labelled_df = with_label(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
        "toxic",
    )
    return drop_toxic(docs, train_toxicity_model(labelled_df))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest doc_id in each group of exact and near duplicates."""
    _begin_stage(spark)
    return keep_one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens."""
    _begin_stage(spark)
    return packing_plan(docs)


STAGES = [
    ("language_id", filter_language),
    ("toxicity", filter_toxicity),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    with using_settings(spark, {BATCH_BYTES_CONF_KEY: get_arrow_batch_limit(spark)}):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _begin_stage(spark: SparkSession) -> None:
    set_arrow_batch_limit(spark)
    release_session_memory(spark)
