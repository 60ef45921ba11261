"""Test the predefined queries and the corpus pipeline on the sample tables."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sirenhouse.llm import queries
from sirenhouse.plain_sql import plain_sql
from sirenhouse.scratch import materialize
from tests.building import collect_sorted
from tests.llm.building import CONFLICTING_COLUMNS, edge_case_rows


@pytest.fixture(scope="module")
def location(samples):
    return str(samples / "sf0.01")


@pytest.mark.parametrize("query", [queries.exact_top_k, queries.jaccard_components])
def test_query_matches_reference_sql(spark, samples, query):
    data_dir = samples / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        assert collect_sorted(query(spark, str(data_dir))) == sorted(
            connection.execute(plain_sql(query.__name__)).fetchall()
        )


def test_resampling_selects_high_quality_documents(spark, location):
    resampled_df = queries.importance_resampling(spark, location).join(
        queries.read_table(spark, location, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted(resampled_df, "quality", "selected"))
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
        > 0.95 * confusion_matrix.total()
    )


def test_pipeline_filters_deduplicates_and_packs_documents(
    spark, location, tmp_path, tokenizer, monkeypatch
):
    documents, labels = (
        pq.read_table(f"{location}/{name}.parquet") for name in ("documents", "labels")
    )
    toxic_by_id = {label["doc_id"]: label["toxic"] for label in labels.to_pylist()}
    held_out_ids = {doc_id for doc_id in toxic_by_id if doc_id % 4 == 0}
    non_toxic_doc = next(
        row
        for row in documents.to_pylist()
        if toxic_by_id.get(row["doc_id"]) == 0 and len(row["text"]) > 2000
    )
    # Inject synthetic rows: an exact duplicate, a near-duplicate and a text without letters.
    injected_rows = [
        (5001, non_toxic_doc["text"]),
        (5002, non_toxic_doc["text"] + " One more line."),
        (5003, "123 456"),
        *edge_case_rows(),
    ]
    injected_records = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_rows
    ]
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(injected_records, documents.schema)]
    )
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(name, pa.array(["extra"] * len(documents)))
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        labels.filter([doc_id not in held_out_ids for doc_id in toxic_by_id]),
        tmp_path / "labels.parquet",
    )

    def materialize_spy(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    stage_outputs = []
    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert [df.columns for df in stage_outputs[:3]] == [documents.column_names] * 3
    language_filtered_ids, non_toxic_ids, deduplicated_ids = (
        {doc_id for (doc_id,) in collect_sorted(df, "doc_id")}
        for df in stage_outputs[:3]
    )

    assert (
        language_filtered_ids.isdisjoint({5003, -1, -2, -3})
        and len(language_filtered_ids & set(range(1000))) >= 995
    )
    assert sum(
        (doc_id in non_toxic_ids) == toxic_by_id[doc_id] for doc_id in held_out_ids
    ) <= 0.05 * len(held_out_ids)
    assert {5001, 5002} <= non_toxic_ids - deduplicated_ids and len(
        deduplicated_ids
    ) > 0.8 * len(non_toxic_ids)
    expected_lengths = Counter()
    for doc_id, text in collect_sorted(stage_outputs[2], "doc_id", "text"):
        expected_lengths[doc_id] += len(tokenizer.encode(text).ids) + 1
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == expected_lengths
