"""Tests for off-heap memory usage in tasks and memory retained by the session after jobs. All texts are synthetic."""

import os
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count

import corpus_pipeline
from sirenhouse.llm import memory, shingles, toxicity
from sirenhouse.llm.arrays import pack_matrix, chunk_text_batches, unpack_binary
from sirenhouse.llm.jaccard_join import jaccard_join
from sirenhouse.llm.queries import read_table
from tests.building import collect_sorted
from tests.llm.building import make_documents_df, table

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 2**20


@pytest.fixture
def probed_corpus(spark, tmp_path, monkeypatch):
    """Write 20 MB of text in one row group and stub the pipeline operators to record each row's batch size."""

    def with_batch_bytes(docs, model=None):
        batch_bytes_udf = arrow_udf(
            lambda texts: pa.array([texts.nbytes] * len(texts)), "long"
        )
        return docs.withColumn("batch_bytes", batch_bytes_udf("text"))

    for name in ("keep_identified", "drop_toxic", "keep_one_per_group", "packing_plan"):
        monkeypatch.setattr(corpus_pipeline, name, with_batch_bytes)
    for name in ("train_language_model", "train_toxicity_model"):
        monkeypatch.setattr(corpus_pipeline, name, lambda rows: None)
    pq.write_table(
        pa.table({"doc_id": range(2000), "text": ["word " * 2000] * 2000}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(pa.table({"doc_id": [0], "toxic": [0]}), tmp_path / "labels.parquet")
    yield str(tmp_path)
    spark.conf.unset(BATCH_SETTING)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_limits_arrow_batch_size(spark, probed_corpus, stage):
    docs = stage(spark, read_table(spark, probed_corpus, "documents"), probed_corpus)
    row_count, max_batch_bytes = docs.agg(count("*"), F.max("batch_bytes")).first()
    assert row_count == 2000 and max_batch_bytes < 8 * MB


def test_pipeline_limits_batch_size_and_restores_session_config(spark, probed_corpus):
    assert (
        corpus_pipeline.run(spark, probed_corpus).agg(F.max("batch_bytes")).first()[0]
        < 8 * MB
    )
    assert spark.conf.get(BATCH_SETTING, None) is None


def test_pipeline_respects_configured_batch_size(spark, probed_corpus):
    spark.conf.set(BATCH_SETTING, "12m")
    assert (
        11 * MB
        < corpus_pipeline.run(spark, probed_corpus).agg(F.max("batch_bytes")).first()[0]
        < 13 * MB
    )
    assert spark.conf.get(BATCH_SETTING) == "12m"


def test_chunk_text_batches_releases_freed_memory():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    for _ in chunk_text_batches([pa.record_batch({"text": ["one text"]})], MB):
        # Interleave live and freed blocks so the allocator cannot trim the heap automatically.
        live_blocks = [np.ones(2**16, np.uint8) for _ in range(1600)][15::16]
        rss_before_trim = get_rss_bytes()
    assert len(live_blocks) == 100 and rss_before_trim - get_rss_bytes() > 50 * MB


def test_find_shared_shingles_peak_memory_is_under_twice_bucket_size():
    # Eight chunks of 250,000 shingles. Each shares its second half with the first half of the next.
    overlap, num_chunks = 125_000, 8
    random_hashes = np.random.default_rng(0).integers(
        2**64, size=(num_chunks + 1, overlap), dtype=np.uint64
    )
    hashes = np.hstack([random_hashes[:-1], random_hashes[1:]])
    bucket = pa.table(
        {
            "bucket": [0] * num_chunks,
            "chunk": range(num_chunks),
            "shingles": pack_matrix(hashes),
            "local_atoms": pack_matrix(np.zeros(hashes.shape, np.uint32)),
            "holders": pack_matrix(np.ones(hashes.shape, np.uint16)),
            "members": pa.nulls(num_chunks),
        }
    )
    tracemalloc.start()
    try:
        result = shingles._find_shared_shingles(bucket)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    shared_atoms, offsets = unpack_binary(result["shares"], shingles.SHARED_ATOM_DTYPE)
    assert np.diff(offsets).tolist() == [1, 2, 2, 2, 2, 2, 2, 1]
    assert (
        set(shared_atoms[["weight", "holders"]].tolist()) == {(overlap, 2)}
        and len(set(shared_atoms["atom"])) == num_chunks - 1
    )
    assert peak_bytes < 2 * bucket.nbytes


def free_native_blocks(spark):
    """Allocate, touch and free JVM off-heap blocks. Return a function that reports the fraction still resident."""
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    page_size = os.sysconf("SC_PAGE_SIZE")
    blocks = [platform.allocateMemory(2**16) for _ in range(400)]
    for block in blocks:
        platform.putLong(None, block + 2**15, 1)
    # Interleave live and freed blocks so the allocator cannot trim the heap automatically.
    del blocks[15::16]
    for block in blocks:
        platform.freeMemory(block)

    def get_resident_fraction():
        with open(
            f"/proc/{spark.sparkContext._gateway.proc.pid}/pagemap", "rb"
        ) as pagemap:
            return np.mean(
                [
                    os.pread(pagemap.fileno(), 8, (block + 2**15) // page_size * 8)[7]
                    >> 7
                    for block in blocks
                ]
            )

    assert get_resident_fraction() > 0.9
    return get_resident_fraction


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_releases_memory_freed_by_earlier_jobs(spark, probed_corpus, stage):
    docs = read_table(spark, probed_corpus, "documents")
    get_resident_fraction = free_native_blocks(spark)
    stage(spark, docs, probed_corpus)
    assert get_resident_fraction() < 0.5


def test_jaccard_join_releases_freed_session_memory(spark):
    get_resident_fraction = free_native_blocks(spark)
    joined = jaccard_join(
        make_documents_df(
            spark, [(1, "one two three"), (2, "one two three"), (3, "four")]
        )
    )
    assert get_resident_fraction() < 0.5
    assert collect_sorted(joined, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_toxicity_training_releases_memory_freed_during_fit(spark, monkeypatch):
    def fit_and_free(*args):
        weights = original_fit(*args)
        residency_probes.append(free_native_blocks(spark))
        return weights

    original_fit = toxicity._fit_machine
    residency_probes = []
    monkeypatch.setattr(toxicity, "_fit_machine", fit_and_free)
    rows = [
        (f"you {word} number {n}", toxic)
        for toxic, word in enumerate(["friend", "dimwit"])
        for n in range(20)
    ]
    model = toxicity.train_toxicity_model(
        table(spark, rows, text=pa.string(), toxic=pa.int32())
    )
    assert residency_probes[0]() < 0.5
    assert np.round(model.scores(pa.array(["you friend", "you dimwit"]))).tolist() == [
        0,
        1,
    ]


def test_release_session_memory_runs_gc_when_trim_is_unsupported(spark, monkeypatch):
    monkeypatch.setattr(memory, "TRIM_COMMAND", "noSuchCommand")
    weak_map = spark._jvm.java.util.WeakHashMap()
    weak_map.put("a key that nothing else refers to", 1)
    memory.release_session_memory(spark)
    assert not weak_map.containsKey("a key that nothing else refers to")
