"""Tests for table state after repairs. The repair reports are compared with SQL elsewhere."""

import pytest

from sirenhouse.plans.audit import complete_audit
from sirenhouse.plans.bookmark import SILVER_JOB, read_bookmark
from sirenhouse.plans.runner import run_load
from sirenhouse.plans.silver_repairs import (
    backfill_gaps,
    purge_duplicates,
    replay_rejects,
)
from sirenhouse.plans.star_repairs import merge_case_variants, repair_fact_keys
from sirenhouse.plans.summary import aggregate_daily_totals, stage_full_summary
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import VALUE_COLUMNS, read_dimension_members
from sirenhouse.tables import (
    CLEAN,
    DAILY_SUMMARY,
    FACT,
    MEMBER_KEYS,
    RAW,
    REJECT,
    RUN_AUDIT,
)
from tests.building import (
    LOAD_TIME,
    clean_row,
    fact_row,
    raw_row,
    collect_sorted,
    write_export,
)


@pytest.fixture
def rough(spark, rough_export):
    return Warehouse.sandbox(spark, rough_export)


def test_backfill_is_idempotent_and_published_by_next_load(spark, tmp_path):
    rows = [
        raw_row(1),
        raw_row(2, incident_county=""),
        raw_row(3, primary_symptom="Cough"),
    ]
    watermark_row = {
        "job_name": SILVER_JOB,
        "last_bronze_id": 2,
        "updated_utc": LOAD_TIME,
    }
    warehouse = Warehouse.sandbox(
        spark, write_export(tmp_path, ems_raw=rows, load_marks=[watermark_row])
    )
    run_load(warehouse)

    assert [
        collect_sorted(backfilled_df, "bronze_id")
        for backfilled_df in backfill_gaps(warehouse)
    ] == [[(1,)], [(2,)]]
    assert all(backfilled_df.isEmpty() for backfilled_df in backfill_gaps(warehouse))
    assert (read_bookmark(warehouse), warehouse.read(REJECT).count()) == (3, 1)

    run_load(warehouse)
    assert collect_sorted(warehouse.read(FACT), "source_row_number") == [(1,), (3,)]
    assert collect_sorted(
        warehouse.read(DAILY_SUMMARY), "run_id", "total_incidents"
    ) == [("run-a", 2)]


def test_replay_rejects_preserves_lineage_and_is_idempotent(spark, tmp_path):
    rows = [
        raw_row(1, incident_dt="", run_id="run-b"),
        raw_row(2, incident_dt="soon"),
        raw_row(3, incident_county=""),
    ]
    warehouse = Warehouse.sandbox(spark, write_export(tmp_path, ems_raw=rows))
    raw_pieces = warehouse.pieces(RAW)
    for _ in range(2):
        replay_rejects(warehouse)
        assert collect_sorted(
            warehouse.read(CLEAN), "bronze_id", "run_id", "source_row_num"
        ) == [(1, "run-b", 1)]
    assert warehouse.pieces(RAW) == raw_pieces


def test_purge_duplicates_keeps_first_row_per_hash_and_corrects_summary(rough):
    def get_first_row_per_hash(table):
        first_by_hash = {}
        for row in sorted(
            rough.read(table).collect(), key=lambda row: row[table.id_column]
        ):
            first_by_hash.setdefault(row.record_hash, tuple(row))
        return list(first_by_hash.values())

    rough.commit(stage_full_summary(rough, rough.read(CLEAN)))
    expected = [get_first_row_per_hash(CLEAN), get_first_row_per_hash(FACT)]
    assert not purge_duplicates(rough).isEmpty()

    assert [
        collect_sorted(rough.read(CLEAN)),
        collect_sorted(rough.read(FACT)),
    ] == expected
    assert collect_sorted(rough.read(DAILY_SUMMARY).drop("load_utc")) == collect_sorted(
        aggregate_daily_totals(rough.read(CLEAN), ["run_id"])
    )
    assert purge_duplicates(rough).isEmpty()


def test_merge_case_variants_keeps_only_surviving_members_and_preserves_facts(rough):
    facts_before = collect_sorted(rough.read(FACT).drop(*MEMBER_KEYS))
    key_mappings = collect_sorted(merge_case_variants(rough))
    surviving_keys = sorted(
        {(dim_name, surviving_key) for dim_name, _, surviving_key in key_mappings}
    )

    assert len(surviving_keys) < len(key_mappings)
    assert (
        collect_sorted(read_dimension_members(rough), "dim_name", "member_key")
        == surviving_keys
    )
    assert collect_sorted(rough.read(FACT).drop(*MEMBER_KEYS)) == facts_before


def test_key_repair_changes_only_the_repaired_keys(spark, tmp_path):
    export = write_export(
        tmp_path,
        dim_lookup=[
            {
                "member_key": 1,
                "dim_name": "county",
                "member_name": "UNKNOWN",
                "unknown_flag": 1,
            }
        ],
        ems_clean=[
            clean_row(1, primary_symptom="Cough"),
            clean_row(2, incident_county="UNKNOWN"),
        ],
        fact_encounter=[fact_row(1, symptom_key=-5), fact_row(2), fact_row(3)],
    )
    warehouse = Warehouse.sandbox(spark, export)
    expected = [row.asDict() for row in sorted(warehouse.read(FACT).collect())]
    repairs_df = repair_fact_keys(warehouse)

    assert collect_sorted(repairs_df, "encounter_key", "role_name", "old_key") == [
        (1, "county", 1),
        (1, "symptom", -5),
    ]
    members = collect_sorted(
        read_dimension_members(warehouse), "dim_name", "member_key", *VALUE_COLUMNS
    )
    assert set(
        collect_sorted(repairs_df, "role_name", "new_key", *VALUE_COLUMNS)
    ) <= set(members)
    expected[0].update(
        {
            f"{role}_key": key
            for role, key in collect_sorted(repairs_df, "role_name", "new_key")
        }
    )
    assert [row.asDict() for row in sorted(warehouse.read(FACT).collect())] == expected
    assert repair_fact_keys(warehouse).isEmpty()


def test_complete_audit_is_idempotent(rough):
    original_rows = collect_sorted(rough.read(RUN_AUDIT))
    complete_audit(rough)
    completed_rows = collect_sorted(rough.read(RUN_AUDIT))
    complete_audit(rough)
    assert original_rows != completed_rows == collect_sorted(rough.read(RUN_AUDIT))
