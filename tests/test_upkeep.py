"""Tests for indexes on historical data, per-run operations and raw data archival."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from sirenhouse.jobs.drills import DrillStopError, FaultInjectingWarehouse
from sirenhouse.operators.frames import df_from_values
from sirenhouse.operators.spans import IdRange
from sirenhouse.plans.archive import ARCHIVE_JOB, ArchiveMismatchError, archive_raw_rows
from sirenhouse.plans.audit import stage_run_completion
from sirenhouse.plans.bookmark import SILVER_JOB, read_bookmarks
from sirenhouse.plans.options import LoadOptions
from sirenhouse.plans.runner import run_load
from sirenhouse.plans.silver import stage_silver
from sirenhouse.plans.silver_repairs import backfill_gaps
from sirenhouse.plans.single_runs import lay_out_by_run, withdraw_runs
from sirenhouse.plans.summary import summarise_runs
from sirenhouse.sources.indexes import read_runs, stage_replace_runs
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import (
    CLEAN,
    DAILY_SUMMARY,
    FACT,
    LAYER_TABLES,
    RAW,
    RAW_ARCHIVE,
    REJECT,
    RUN_AUDIT,
)
from tests.building import (
    LOAD_TIME,
    clean_row,
    raw_row,
    make_table_df,
    collect_sorted,
    write_export,
)


def load_rows(warehouse, *rows):
    raw_df = make_table_df(warehouse.spark, RAW, rows)
    changes = stage_silver(warehouse, raw_df, IdRange.of(raw_df, "bronze_id"))
    warehouse.commit(*changes)
    return changes


def run_ids_df(warehouse, *run_ids):
    return df_from_values(warehouse.spark, "run_id", run_ids)


def silver_watermark_rows(bronze_id):
    return [
        {"job_name": SILVER_JOB, "last_bronze_id": bronze_id, "updated_utc": LOAD_TIME}
    ]


def test_indexes_find_all_records_after_appends_merges_and_deletes(
    spark, warehouse, monkeypatch
):
    def load_and_count_inserts(run_id, *months):
        rows = (
            raw_row(month, run_id=run_id, incident_dt=f"{month}/1/2025")
            for month in months
        )
        return load_rows(warehouse, *rows)[0].rows

    monkeypatch.setattr("sirenhouse.sources.indexes.MOST_UNINDEXED_ROWS", 1)
    monkeypatch.setattr("sirenhouse.sources.indexes.MERGE_FACTOR", 3)
    assert [
        load_and_count_inserts("a", 1, 2),
        load_and_count_inserts("b", 1, 3, 4),
        load_and_count_inserts("c", 2, 3, 5, 6),
    ] == [2, 2, 2]
    assert load_and_count_inserts("d", 1, 4, 6) == 0
    assert (
        len(
            {
                piece.index
                for piece in Warehouse.open(spark, warehouse.root)
                .pieces(CLEAN)
                .values()
            }
        )
        == 1
    )
    assert sum("/index-" in folder for folder in warehouse.superseded_folders()) == 3

    warehouse.commit(stage_replace_runs(warehouse, CLEAN, run_ids_df(warehouse, "B")))
    assert load_and_count_inserts("e", 2, 3, 5) == 1
    assert not spark.catalog.listTables()


def test_summarising_or_completing_run_reads_only_its_own_files(
    spark, warehouse, monkeypatch
):
    def load_run(run_id):
        return load_rows(
            warehouse,
            raw_row(1, run_id=run_id, incident_county=run_id),
            raw_row(2, run_id=run_id, injury_flg="?"),
        )

    def spy_stage_append(table, rows, *args):
        files_read.update(
            path
            for path in rows.inputFiles()
            if CLEAN.name in path or REJECT.name in path
        )
        return Warehouse.stage_append(warehouse, table, rows, *args)

    _, run_b_changes, _ = map(load_run, "abc")
    summarise_runs(warehouse, run_ids_df(warehouse, "a"))
    summary_before = collect_sorted(warehouse.read(DAILY_SUMMARY))
    files_read = set()
    monkeypatch.setattr(warehouse, "stage_append", spy_stage_append)
    summarise_runs(warehouse, run_ids_df(warehouse, "B"))
    audit_change = stage_run_completion(
        warehouse, make_table_df(spark, RUN_AUDIT, [{"run_id": "B"}])
    )

    assert files_read == {
        path
        for change in run_b_changes
        for path in warehouse.read_change(change).inputFiles()
    }
    assert collect_sorted(warehouse.read(DAILY_SUMMARY))[:-1] == summary_before
    assert collect_sorted(
        warehouse.read_change(audit_change), "run_status", "rows_rejected"
    ) == [("SUCCESS", 1)]


def test_lay_out_by_run_enables_file_pruning_on_export(spark, tmp_path):
    rows = [clean_row(row_id, run_id=f"Run-{row_id % 10}") for row_id in range(50)]
    warehouse = Warehouse.sandbox(spark, write_export(tmp_path, ems_clean=rows))
    rows_before = collect_sorted(warehouse.read(CLEAN))
    lay_out_by_run(warehouse)
    run_df = read_runs(warehouse, CLEAN, run_ids_df(warehouse, "RUN-3"))

    assert collect_sorted(warehouse.read(CLEAN)) == rows_before
    assert collect_sorted(run_df, "silver_id") == [(3,), (13,), (23,), (33,), (43,)]
    assert len(run_df.inputFiles()) == 1 < len(warehouse.read(CLEAN).inputFiles())


def test_withdrawn_run_is_replaced_by_later_duplicates_and_never_reloaded(
    spark, tmp_path
):
    def snapshot_layers():
        lineages = [
            collect_sorted(warehouse.read(table), "run_id", "bronze_id")
            for table in (CLEAN, REJECT)
        ]
        return (
            *lineages,
            collect_sorted(warehouse.read(FACT), "run_id"),
            collect_sorted(warehouse.read(DAILY_SUMMARY), "run_id"),
        )

    run_county_pairs = [
        ("bad", "Alder"),
        ("bad", "Birch"),
        ("bad", ""),
        ("worse", "Alder"),
        ("good", " alder"),
    ]
    rows = [
        raw_row(row_id, run_id=run_id, incident_county=county)
        for row_id, (run_id, county) in enumerate(run_county_pairs, 1)
    ]
    warehouse = FaultInjectingWarehouse.sandbox(
        spark, write_export(tmp_path, ems_raw=rows)
    )
    run_load(warehouse)
    runs_df = run_ids_df(warehouse, "BAD", "worse", "unheard of")
    snapshot_before = snapshot_layers()

    warehouse.stop_before = FACT
    with pytest.raises(DrillStopError):
        withdraw_runs(warehouse, runs_df)
    assert snapshot_layers() == snapshot_before

    withdraw_runs(warehouse, runs_df)
    expected = ([("good", 5)], [], [("good",)], [("good",)])
    assert snapshot_layers() == expected
    assert warehouse.read(CLEAN).first().silver_id > 2
    assert warehouse.count(RAW) == 5

    pieces_before = [warehouse.pieces(table) for table in LAYER_TABLES]
    withdraw_runs(warehouse, runs_df)
    backfill_gaps(warehouse)
    assert [warehouse.pieces(table) for table in LAYER_TABLES] == pieces_before
    run_load(warehouse, LoadOptions(full_refresh=True, silver_only=True))
    assert snapshot_layers() == expected


def test_interrupted_archival_does_not_lose_or_duplicate_rows(spark, tmp_path):
    february_load = {"load_utc": datetime(2025, 2, 28, 23, 59)}
    rows = [
        raw_row(1, **february_load),
        raw_row(2, disposition_hospital=""),
        raw_row(3, injury_flg="N"),
        raw_row(9),
    ]
    archived_rows = [raw_row(0, **february_load), rows[0], raw_row(2)]
    export = write_export(
        tmp_path,
        ems_raw=rows,
        ems_raw_archive=archived_rows,
        load_marks=silver_watermark_rows(5),
    )
    warehouse = FaultInjectingWarehouse.sandbox(spark, export)
    rows_before = collect_sorted(warehouse.read(RAW))
    outcomes_df = archive_raw_rows(Warehouse.sandbox(spark, export))
    assert collect_sorted(outcomes_df) == [
        (1, "CONFIRMED"),
        (2, "REPLACED"),
        (3, "MOVED"),
    ]

    warehouse.stop_before = RAW
    with pytest.raises(DrillStopError):
        archive_raw_rows(warehouse)
    assert (collect_sorted(warehouse.read(RAW)), read_bookmarks(warehouse)) == (
        rows_before,
        {SILVER_JOB: 5},
    )

    archive_raw_rows(warehouse)
    assert archive_raw_rows(warehouse).isEmpty()
    assert (
        collect_sorted(warehouse.read(RAW_ARCHIVE))[1:]
        + collect_sorted(warehouse.read(RAW))
        == rows_before
    )
    assert read_bookmarks(warehouse) == {SILVER_JOB: 5, ARCHIVE_JOB: 3}
    february_df = warehouse.read_month(RAW_ARCHIVE, date(2025, 2, 1))
    assert (
        collect_sorted(february_df, "bronze_id"),
        len(february_df.inputFiles()),
    ) == ([(0,), (1,)], 1)

    run_load(warehouse, LoadOptions(full_refresh=True, silver_only=True))
    assert collect_sorted(warehouse.read(CLEAN), "bronze_id") == [(0,), (3,)]


def test_corrupt_copy_fails_archival_before_source_rows_are_deleted(spark, tmp_path):
    class CorruptingWarehouse(Warehouse):
        def stage_append(self, table, rows, *args):
            return super().stage_append(
                table, rows.withColumn("incident_county", lit("Alde")), *args
            )

    warehouse = CorruptingWarehouse.sandbox(
        spark,
        write_export(
            tmp_path, ems_raw=[raw_row(1)], load_marks=silver_watermark_rows(1)
        ),
    )
    with pytest.raises(ArchiveMismatchError):
        archive_raw_rows(warehouse)
    assert (warehouse.count(RAW), read_bookmarks(warehouse)) == (1, {SILVER_JOB: 1})
