"""Check physical plans for performance problems that would not show up on small datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from sirenhouse.monitoring.reconciliation import run_volume_reconciliation
from sirenhouse.operators.spans import IdRange
from sirenhouse.plans.bookmark import read_increment
from sirenhouse.plans.gold import stage_star
from sirenhouse.plans.silver import validate_raw_rows, find_new_rejects, stage_silver
from sirenhouse.quality.raw_rows import raw_typed_view
from sirenhouse.reports.volumes import peak_busy_units, star_report
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import RAW, REJECT
from tests.building import clean_row, raw_row, make_table_df, write_export

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written_plans(monkeypatch, configure):
    """Capture the physical plan of every subsequent Parquet write."""
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1000)
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.fixture
def sample(spark, samples):
    return Warehouse.open(spark, str(samples / "sf0.1"))


def test_star_report_shuffles_once_and_prunes_columns(spark, sample, explain):
    plan = explain(star_report(spark, sample.root))
    assert plan.count("BroadcastHashJoin") == 4
    assert plan.count("Exchange hashpartitioning") == 1
    assert "record_hash" not in plan
    assert "dim_symptom" not in plan


def test_silver_hashes_once_and_deduplicates_before_single_shuffle(
    spark, sample, written_plans
):
    warehouse = Warehouse.sandbox(spark, sample.root)
    increment_df = read_increment(warehouse).filter("bronze_id % 20 = 0")
    stage_silver(warehouse, increment_df, IdRange.of(increment_df, "bronze_id"))

    (raw_plan,) = (plan for plan in written_plans if "ems_raw" in plan)
    assert "GreaterThan(bronze_id" in raw_plan
    assert raw_plan.count("sha2(") == "".join(written_plans).count("sha2(") == 1
    (clean_plan,) = (plan for plan in written_plans if "silver_id" in plan)
    assert re.search(r"WindowGroupLimit .* Partial", clean_plan)
    assert "ReadSchema: struct<record_hash:string>" in clean_plan
    assert clean_plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in clean_plan


def test_large_history_is_read_from_bucketed_index_without_shuffle(
    spark, sample, written_plans, monkeypatch
):
    monkeypatch.setattr("sirenhouse.sources.indexes.MOST_UNINDEXED_ROWS", 10_000)
    warehouse = Warehouse.sandbox(spark, sample.root)
    increment_df = make_table_df(spark, RAW, [raw_row(1)])
    clean_df = warehouse.read_change(
        stage_silver(warehouse, increment_df, IdRange.of(increment_df, "bronze_id"))[0]
    )
    stage_star(warehouse, clean_df, IdRange.of(clean_df, "silver_id"))

    bucketed_plans = [plan for plan in written_plans if "Bucketed: true" in plan]
    assert len(bucketed_plans) == 2
    for plan in bucketed_plans:
        assert re.search(
            r"Sort \[digest.*\n.*Project.*\n.*Filter.*\n.*FileScan .* Bucketed: true",
            plan,
        )
        assert "EqualTo(record_month,202503)" in plan
        assert "ems_clean.parquet" not in plan and "fact_encounter.parquet" not in plan


def test_reconciliation_skips_hashing_when_lineage_resolves_all_rows(
    spark, tmp_path, written_plans, explain
):
    export = write_export(
        tmp_path,
        ems_raw=[raw_row(-1), raw_row(2)],
        ems_clean=[clean_row(1, source_row_num=-1)],
    )
    plan = explain(run_volume_reconciliation(spark, export)) + "".join(written_plans)
    assert "sha2" not in plan and "primary_symptom" not in plan


def test_rejects_query_prunes_milestone_columns(sample, explain):
    assert "unit_left_scene_dt" not in explain(
        find_new_rejects(validate_raw_rows(read_increment(sample)), sample.read(REJECT))
    )


def test_overlaps_are_counted_without_a_join(spark, sample, explain):
    assert "Join" not in explain(peak_busy_units(spark, sample.root))


def test_casting_and_hashing_codegen_stays_under_jit_limit(
    spark, sample, explain, configure
):
    configure("spark.sql.adaptive.enabled", False)
    silver_df = validate_raw_rows(read_increment(sample))
    generated_code = explain(silver_df, "codegen") + explain(
        raw_typed_view(spark, sample.root), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_COMPILED_METHOD_BYTES
    )
