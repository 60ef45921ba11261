"""Tests for Parquet table staging, commits, upserts and compaction, and for scratch directories."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from sirenhouse.scratch import CHECKPOINT_SETTING, scratch_folder
from sirenhouse.sources.warehouse import ConcurrentLoadError, Warehouse
from sirenhouse.tables import CLEAN, FACT, RAW
from tests.building import (
    clean_row,
    raw_row,
    make_table_df,
    collect_sorted,
    write_export,
)


def stage_raw(warehouse, *bronze_ids):
    return warehouse.stage_append(
        RAW, make_table_df(warehouse.spark, RAW, map(raw_row, bronze_ids))
    )


def read_raw_ids(warehouse):
    return [
        bronze_id for (bronze_id,) in collect_sorted(warehouse.read(RAW), "bronze_id")
    ]


def reopen_warehouse(warehouse):
    return Warehouse.open(warehouse.spark, warehouse.root)


def test_missing_table_reads_as_empty_but_missing_warehouse_raises(warehouse):
    assert warehouse.read(FACT).schema == FACT.schema
    assert warehouse.read(FACT).isEmpty()
    with pytest.raises(FileNotFoundError):
        reopen_warehouse(warehouse)


def test_changes_and_watermarks_commit_atomically(spark, warehouse):
    warehouse.commit(stage_raw(warehouse, 1))
    snapshot_df = warehouse.read(RAW)
    changes = [
        stage_raw(warehouse, 2),
        warehouse.stage_append(CLEAN, make_table_df(spark, CLEAN, [clean_row(9)])),
    ]
    assert read_raw_ids(reopen_warehouse(warehouse)) == [1]
    assert warehouse.read(RAW, after=changes).count() == 2

    warehouse.commit(*changes, marks={(CLEAN, "through"): 2})
    reopened = reopen_warehouse(warehouse)
    assert (
        read_raw_ids(reopened),
        reopened.last_id(CLEAN),
        reopened.mark(CLEAN, "through"),
    ) == ([1, 2], 9, 2)
    assert snapshot_df.count() == 1


def test_open_finds_latest_committed_version(warehouse):
    for version in range(1, 19):
        warehouse.commit()
        assert reopen_warehouse(warehouse).version == version


def test_copied_warehouse_reads_its_own_files(spark, tmp_path):
    original = Warehouse(spark, str(tmp_path / "original"))
    original.commit(stage_raw(original, 1))
    restored = Warehouse.open(
        spark, str(shutil.copytree(tmp_path / "original", tmp_path / "restored"))
    )
    assert read_raw_ids(restored) == [1]
    assert all("/restored/" in path for path in restored.read(RAW).inputFiles())


def test_concurrent_commit_is_rejected(warehouse):
    warehouse.commit(stage_raw(warehouse, 1))
    concurrent_writer = reopen_warehouse(warehouse)
    warehouse.commit(stage_raw(warehouse, 2))
    with pytest.raises(ConcurrentLoadError):
        concurrent_writer.commit(stage_raw(concurrent_writer, 3))
    assert read_raw_ids(reopen_warehouse(warehouse)) == [1, 2]


def test_append_requires_all_schema_columns(spark, warehouse):
    with pytest.raises(ValueError, match="lack run_id"):
        warehouse.stage_append(
            RAW, make_table_df(spark, RAW, [raw_row(1)]).drop("run_id")
        )


def test_sandbox_does_not_modify_source(spark, tmp_path):
    export = write_export(tmp_path, ems_raw=[raw_row(1)], ems_clean=[clean_row(1)])
    files_before = {path: path.read_bytes() for path in tmp_path.iterdir()}
    sandbox = Warehouse.sandbox(spark, export, [RAW])
    sandbox.commit(stage_raw(sandbox, 2))
    assert read_raw_ids(reopen_warehouse(sandbox)) == [1, 2]
    assert sandbox.read(CLEAN).isEmpty()
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == files_before


def test_deleted_row_id_is_not_reused(spark, tmp_path):
    warehouse = Warehouse.sandbox(
        spark, write_export(tmp_path, ems_raw=[raw_row(1), raw_row(50)])
    )
    warehouse.commit(
        warehouse.stage_replace(RAW, make_table_df(spark, RAW, [raw_row(1)]))
    )
    assert reopen_warehouse(warehouse).last_id(RAW) == 50


def test_incremental_read_does_not_list_old_files(warehouse):
    warehouse.commit(stage_raw(warehouse, 1, 2))
    latest_change = stage_raw(warehouse, 3, 4)
    warehouse.commit(latest_change)
    incremental_df = reopen_warehouse(warehouse).read_above(RAW, 3)
    assert collect_sorted(incremental_df, "bronze_id") == [(4,)]
    assert set(incremental_df.inputFiles()) == set(
        warehouse.read_change(latest_change).inputFiles()
    )


def test_large_table_upsert_rewrites_only_affected_folders(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("sirenhouse.sources.warehouse.SMALL_TABLE_BYTES", 0)
    six_runs_df = make_table_df(
        spark, RAW, (raw_row(row_id, run_id=f"run-{row_id}") for row_id in range(1, 7))
    )
    warehouse.commit(
        warehouse.stage_append(RAW, six_runs_df, folders=100), stage_raw(warehouse, 7)
    )
    assert len(warehouse.pieces(RAW)) == warehouse.count(RAW) == 7

    for changed_id in (1, 6):
        files_before = set(warehouse.read(RAW).inputFiles())
        upsert_df = make_table_df(
            spark,
            RAW,
            [raw_row(changed_id, incident_county="Birch"), raw_row(changed_id + 10)],
        )
        warehouse.commit(warehouse.stage_upsert(RAW, upsert_df, ["bronze_id"]))
        assert len(files_before - set(warehouse.read(RAW).inputFiles())) == 1

    assert read_raw_ids(reopen_warehouse(warehouse)) == [1, 2, 3, 4, 5, 6, 7, 11, 16]
    assert warehouse.superseded_folders() == []
    assert collect_sorted(
        warehouse.read(RAW).filter(col("incident_county") == "Birch"), "bronze_id"
    ) == [(1,), (6,)]


def test_compaction_merges_small_files_when_count_exceeds_threshold(warehouse):
    warehouse.commit(*(stage_raw(warehouse, bronze_id) for bronze_id in range(1, 5)))
    rows_before = collect_sorted(warehouse.read(RAW))
    warehouse.compact(most_small_pieces=4)
    small_folders = sorted(warehouse.pieces(RAW))
    assert len(small_folders) == 4

    warehouse.compact(most_small_pieces=3)
    assert warehouse.superseded_folders() == small_folders
    assert len(reopen_warehouse(warehouse).read(RAW).inputFiles()) == 1
    assert collect_sorted(warehouse.read(RAW)) == rows_before
    assert collect_sorted(warehouse.read_above(RAW, 3), "bronze_id") == [(4,)]


def fake_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_folder_is_under_shared_checkpoint_dir():
    session = fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert scratch_folder(session, "step").startswith("hdfs:///shared/sirenhouse/step-")


def test_scratch_folder_does_not_fall_back_to_local_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(fake_cluster_session({}), "step")
