"""Test dimension members, surrogate keys and SCD Type 2 history."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from sirenhouse.operators.versions import OPEN_END, OPEN_START
from sirenhouse.plans.calendar import stage_calendar
from sirenhouse.plans.dimensions import extract_candidate_members, stage_members
from sirenhouse.plans.history import SERVICE_LEVEL_COLUMN, merge_history
from sirenhouse.plans.options import LoadOptions
from sirenhouse.plans.runner import run_load
from sirenhouse.quality.integrity import fact_foreign_key_check
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import COUNTY, PROVIDER, read_dimension_members, read_star
from sirenhouse.tables import AGENCY_HISTORY, CLEAN, DIM_PROVIDER, FACT
from tests.building import (
    clean_row,
    fact_row,
    make_table_df,
    collect_sorted,
    write_export,
)


def make_county_member(key, name, unknown_flag=0):
    return {
        "member_key": key,
        "dim_name": "county",
        "member_name": name,
        "unknown_flag": unknown_flag,
    }


def test_new_surrogate_keys_exceed_existing_keys_and_reload_is_idempotent(
    spark, rough_export
):
    warehouse = Warehouse.sandbox(spark, rough_export)
    clean_df = warehouse.read(CLEAN)
    existing_keys = collect_sorted(
        read_dimension_members(warehouse), "dim_name", "member_key"
    )
    warehouse.commit(
        *stage_members(warehouse, extract_candidate_members(clean_df)).changes,
        stage_calendar(warehouse, clean_df),
    )

    keys = collect_sorted(read_dimension_members(warehouse), "dim_name", "member_key")
    max_existing_keys = dict(existing_keys)
    assert len(keys) == len(set(keys)) > len(existing_keys)
    assert all(
        key > max_existing_keys[dim_name]
        for dim_name, key in set(keys) - set(existing_keys)
    )
    assert stage_members(warehouse, extract_candidate_members(clean_df)).changes == []
    assert stage_calendar(warehouse, clean_df).rows == 0


def test_facts_resolve_to_lowest_matching_current_key_or_unknown_member(
    spark, tmp_path
):
    provider = dict.fromkeys(PROVIDER.value_columns, "Volunteer")
    expired = {
        "effective_start": OPEN_START,
        "effective_end": date(2020, 1, 1),
        "is_current": False,
        "unknown_flag": 0,
    }
    fall_complaint = {"chief_complaint_dispatch": "Fall", "unknown_flag": 0}
    export_path = write_export(
        tmp_path,
        dim_lookup=[
            make_county_member(8, "UNKNOWN", 1),
            make_county_member(4, "UNKNOWN", 1),
            make_county_member(6, "Alder"),
        ],
        dim_complaint=[
            {"complaint_key": 2, "chief_complaint_dispatch": "", "unknown_flag": 0},
            {"complaint_key": 9, **fall_complaint},
            {"complaint_key": 5, **fall_complaint, "chief_complaint_anatomic_loc": ""},
        ],
        dim_provider=[{"provider_key": 3, **provider, **expired}],
        ems_clean=[
            clean_row(1, chief_complaint_dispatch="Fall", **provider),
            clean_row(2, incident_county=None),
            clean_row(3, incident_county="UNKNOWN"),
        ],
    )
    warehouse = Warehouse.sandbox(spark, export_path)
    run_load(warehouse, LoadOptions(gold_only=True))

    current_provider = (
        warehouse.read(DIM_PROVIDER)
        .filter(col("is_current") & (col("unknown_flag") == 0))
        .first()
    )
    keys = collect_sorted(
        warehouse.read(FACT),
        "source_row_number",
        "county_key",
        "complaint_key",
        "provider_key",
    )
    assert keys == [
        (1, 6, 5, current_provider.provider_key),
        (2, 4, 10, 4),
        (3, 4, 10, 4),
    ]


@pytest.mark.parametrize(
    "ignore_case, published",
    [(False, ["ALDER", "birch", "Birch "]), (True, ["Alder", "Birch ", "Birch "])],
)
def test_case_variants_are_distinct_members_unless_case_is_ignored(
    spark, tmp_path, ignore_case, published
):
    rows = [
        clean_row(index, incident_county=name)
        for index, name in enumerate(["ALDER", "birch", "Birch "])
    ]
    warehouse = Warehouse.sandbox(
        spark,
        write_export(
            tmp_path, ems_clean=rows, dim_lookup=[make_county_member(1, "Alder")]
        ),
    )
    run_load(warehouse, LoadOptions(gold_only=True, ignore_case=ignore_case))

    facts_df = read_star(warehouse, "incident_county")
    assert collect_sorted(facts_df, "source_row_number", "incident_county") == list(
        enumerate(published)
    )
    assert collect_sorted(COUNTY.members(warehouse), "value_1") == sorted(
        (name,) for name in {"Alder", "UNKNOWN", *published}
    )


def test_date_keys_are_validated_against_calendar_when_it_exists(spark, tmp_path):
    def count_orphans():
        return dict(
            collect_sorted(
                fact_foreign_key_check(spark, warehouse.root),
                "key_column",
                "orphan_rows",
            )
        )

    facts = [
        fact_row(key, incident_date_key=key)
        for key in (2025_03_01, 2025_03_02, 2025_02_30)
    ]
    warehouse = Warehouse.sandbox(
        spark, write_export(tmp_path, ems_clean=[clean_row(1)], fact_encounter=facts)
    )
    assert count_orphans()["incident_date_key"] == 1
    warehouse.commit(stage_calendar(warehouse, warehouse.read(CLEAN)))
    assert count_orphans()["incident_date_key"] == 1
    warehouse.commit(stage_calendar(warehouse, warehouse.read(CLEAN), afresh=True))
    assert count_orphans()["incident_date_key"] == 2


def test_history_merge_expires_versions_preserves_keys_and_applies_late_arriving_rows(
    spark, warehouse
):
    def make_month_df(month, *levels):
        agency = {
            "provider_type_structure": "County",
            "provider_type_service": "Ground",
        }
        rows = [
            clean_row(
                1,
                incident_dttm=datetime(2024, month, 9),
                **agency,
                **{SERVICE_LEVEL_COLUMN: level},
            )
            for level in levels
        ]
        return make_table_df(spark, CLEAN, rows)

    def read_history():
        return collect_sorted(
            warehouse.read(AGENCY_HISTORY),
            "effective_start",
            "effective_end",
            SERVICE_LEVEL_COLUMN,
            "version_key",
        )

    merge_history(
        warehouse, make_month_df(1, "Basic", "Basic", "Advanced", None, None, None)
    )
    first_key = read_history()[0][-1]
    updates_df = make_month_df(3, "Basic", "Advanced").union(make_month_df(4, "Basic"))
    merge_history(warehouse, updates_df)

    versions = read_history()
    assert [version[:-1] for version in versions] == [
        (OPEN_START, date(2024, 2, 29), "Basic"),
        (date(2024, 3, 1), date(2024, 3, 31), "Advanced"),
        (date(2024, 4, 1), OPEN_END, "Basic"),
    ]
    assert versions[0][-1] == first_key
    assert len({version[-1] for version in versions}) == 3
    merge_history(warehouse, updates_df)
    assert read_history() == versions

    # Late-arriving rows change January to Advanced, so March no longer starts a version. April's is unchanged.
    merge_history(
        warehouse,
        make_month_df(1, "Basic", "Basic", "Advanced", "Advanced", "Advanced"),
    )
    assert read_history()[0][:-1] == (OPEN_START, date(2024, 3, 31), "Advanced")
    assert read_history()[1:] == versions[2:]
