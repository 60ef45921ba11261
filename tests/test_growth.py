"""Scalability tests: job count, shuffle bytes and rows per task must not grow faster than the input."""

import random
from collections import Counter

import pytest

from sirenhouse.jobs.drills import DrillStopError
from sirenhouse.jobs.file_loads import trace_row_lineage
from sirenhouse.jobs.silver_loads import run_silver_catch_up
from sirenhouse.operators.dedupe import keep_first, apply_row_selector
from sirenhouse.operators.sizes import BROADCAST_LIMIT_SETTING, fits_broadcast
from sirenhouse.operators.spans import IdRange, with_batch_no_from_ranges, with_batch_no
from sirenhouse.plans.bookmark import read_bookmark
from sirenhouse.plans.options import LoadOptions
from sirenhouse.plans.runner import run_load
from sirenhouse.plans.steps import ROW_COUNT_METRICS
from sirenhouse.quality.integrity import constraint_violations, key_uniqueness_check
from sirenhouse.quality.raw_rows import raw_column_profile
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.streaming.replays import stream_bronze_ingest
from sirenhouse.tables import (
    CLEAN,
    DAILY_SUMMARY,
    FACT,
    LOAD_BOOKMARKS,
    REJECT,
    STEP_LOG,
)
from tests.building import (
    LOAD_TIME,
    clean_row,
    fact_row,
    make_df,
    raw_row,
    record_hash,
    make_table_df,
    collect_sorted,
    write_export,
)
from tests.measuring import measured

# Each record appears at most twice, every fifth row is invalid, and each run has up to seven rows.
BACKLOG = [
    raw_row(
        n**3,
        run_id=f"run-{n // 7}",
        incident_county=f"County {n % 21}" if n % 5 else "",
    )
    for n in range(1, 37)
]


@pytest.mark.parametrize("size", [1, 2, 5, 17])
def test_range_based_batch_numbers_match_count_based_batch_numbers(spark, size):
    df = make_df(spark, id=[n**13 for n in range(-8, 9)])
    batches = list(IdRange.of(df, "id").split(df, size))
    assert collect_sorted(with_batch_no_from_ranges(df, batches)) == collect_sorted(
        with_batch_no(df, "id", size)
    )


def test_job_count_does_not_scale_with_batches_and_each_batch_commits_separately(
    spark, tmp_path
):
    export_path = write_export(tmp_path, ems_raw=BACKLOG)
    with measured(spark) as large_batch_metrics:
        run_silver_catch_up(Warehouse.sandbox(spark, export_path), 12)
    with measured(spark) as small_batch_metrics:
        report_df = run_silver_catch_up(
            warehouse := Warehouse.sandbox(spark, export_path), 3
        )
    assert 0 < small_batch_metrics.jobs < large_batch_metrics.jobs * 1.2

    batches = collect_sorted(report_df, "batch_no", "rows_added", "rows_invalid")
    for table, column_index in ((CLEAN, 1), (REJECT, 2)):
        _exported, *committed = warehouse.pieces(table).values()
        assert [piece.rows for piece in committed] == [
            batch[column_index] for batch in batches if batch[column_index]
        ]
    county_counts = Counter(
        county for (county,) in collect_sorted(warehouse.read(CLEAN), "incident_county")
    )
    assert county_counts == {
        row["incident_county"]: 1 for row in BACKLOG if row["incident_county"]
    }


@pytest.fixture
def audited(tmp_path):
    rows_per_run = Counter(row["run_id"] for row in BACKLOG)
    common_fields = {
        "file_name": "feed.csv",
        "run_status": "RUNNING",
        "started_utc": LOAD_TIME,
    }
    audit_rows = [
        {"run_id": run_id, "rows_bronze": count, **common_fields}
        for run_id, count in rows_per_run.items()
    ]
    return write_export(tmp_path, ems_raw=BACKLOG, run_audit=audit_rows)


def test_job_count_does_not_scale_with_batches_when_logging_steps_per_run(
    spark, audited, monkeypatch
):
    def measure_load(batch_size):
        with measured(spark) as metrics:
            run_load(
                warehouse := Warehouse.sandbox(spark, audited),
                LoadOptions(silver_only=True, batch_size=batch_size),
            )
        return metrics.jobs, collect_sorted(
            warehouse.read(STEP_LOG), "run_id", "step_status", *ROW_COUNT_METRICS
        )

    baseline_jobs, step_log = measure_load(12)
    assert 0 < measure_load(3)[0] < baseline_jobs * 1.2
    monkeypatch.setattr("sirenhouse.plans.silver.PASS_BATCHES", 1)
    assert step_log == measure_load(12)[1]


def test_load_failing_mid_pass_does_not_commit_later_batches(spark, audited):
    class FailingWarehouse(Warehouse):
        def commit(self, *changes, **options):
            if (
                any(change.table == LOAD_BOOKMARKS for change in changes)
                and read_bookmark(self) == 6**3
            ):
                raise DrillStopError
            super().commit(*changes, **options)

    with pytest.raises(DrillStopError):
        run_load(
            warehouse := FailingWarehouse.sandbox(spark, audited),
            LoadOptions(silver_only=True, batch_size=3),
        )
    assert collect_sorted(warehouse.read(LOAD_BOOKMARKS), "last_bronze_id") == [(6**3,)]
    assert collect_sorted(warehouse.read(CLEAN), "bronze_id") == [
        (n**3,) for n in (1, 2, 3, 4, 6, 7, 8, 9)
    ]
    assert [
        entry[1:]
        for entry in collect_sorted(
            warehouse.read(STEP_LOG), "step_log_id", "step_status", *ROW_COUNT_METRICS
        )
    ] == [
        ("SUCCESS", 3, 3, 0),
        ("SUCCESS", 3, 2, 1),
        ("FAILED", 3, 3, 0),
    ]


@pytest.fixture
def in_bulk(monkeypatch):
    """Treat every load as a bulk load."""
    monkeypatch.setattr("sirenhouse.operators.spans.BULK_ROWS", 0)


@pytest.mark.parametrize(
    "ids, limit",
    [
        (range(-130, 130), 2**20),
        (range(200), -1),
        ([-(2**63), 0, 63, 2**63 - 1], 2**20),
        ([1, 1, 2, None], 2**20),
    ],
)
def test_deduplicating_on_projection_matches_deduplicating_full_rows(
    spark, in_bulk, configure, ids, limit
):
    def deduplicate(df):
        return keep_first(df, ["key"], "id")

    configure(BROADCAST_LIMIT_SETTING, limit)
    df = make_df(
        spark,
        id=ids,
        key=[(n or 0) ** 2 % 189 for n in ids],
        text=[str(n) for n in ids],
    )
    assert Counter(
        apply_row_selector(
            df, IdRange.of(df, "id"), deduplicate, df.drop("text")
        ).collect()
    ) == Counter(deduplicate(df).collect())


@pytest.mark.parametrize(
    "keep_batch_repeats, kept", [(False, [1, 3, 5]), (True, [1, 2, 3, 5, 6])]
)
def test_bulk_load_does_not_shuffle_full_rows(
    spark, tmp_path, in_bulk, keep_batch_repeats, kept
):
    payload = random.Random(1).randbytes(50_000).hex()
    rows = [
        raw_row(n, incident_county=f"County {(n + 1) // 2}", file_name=payload)
        for n in range(1, 7)
    ]
    warehouse = Warehouse.sandbox(spark, write_export(tmp_path, ems_raw=rows))
    with measured(spark) as metrics:
        run_load(
            warehouse,
            LoadOptions(
                keep_batch_repeats=keep_batch_repeats,
                batch_size=3,
                batches_per_commit=2,
            ),
        )
    assert 0 < metrics.shuffled_bytes < len(payload) / 2
    assert collect_sorted(warehouse.read(FACT), "source_row_number", "file_name") == [
        (n, payload) for n in kept
    ]


def random_hashes(count):
    return [random.Random(seed).randbytes(32).hex().upper() for seed in range(count)]


def test_lineage_trace_shuffles_less_than_total_size_of_historical_hashes(
    spark, tmp_path, no_broadcasts
):
    rows = [raw_row(1), raw_row(2, incident_county="")]
    hashes = [record_hash(rows[0]), *random_hashes(3000)]
    facts = [
        fact_row(key, record_hash=digest) for key, digest in enumerate(hashes, start=1)
    ]
    warehouse = Warehouse.open(
        spark, write_export(tmp_path, ems_raw=rows, fact_encounter=facts)
    )
    with measured(spark) as metrics:
        assert collect_sorted(
            trace_row_lineage(warehouse, 0), "outcome", "published"
        ) == [("KNOWN", True), ("REJECTED", False)]
    assert 0 < metrics.shuffled_bytes < 56 * len(facts)


@pytest.fixture
def twenty_tasks_of_rows(tmp_path, monkeypatch):
    """Write an export of 2,000 raw rows and set a target of 100 rows per task. Ten row numbers are duplicated."""
    monkeypatch.setattr("sirenhouse.operators.counting.ROWS_PER_TASK", 100)
    rows = [
        raw_row(n, source_row_num=n % 1990, primary_symptom=f"Symptom {n % 1999}")
        for n in range(2000)
    ]
    return write_export(tmp_path, ems_raw=rows)


def test_constraint_check_limits_keys_per_task(spark, twenty_tasks_of_rows):
    with measured(spark) as metrics:
        results = collect_sorted(constraint_violations(spark, twenty_tasks_of_rows))
    assert [rule for rule in results if rule[-1]] == [("UNIQUE", "raw_lineage", 10)]
    assert 0 < metrics.most_rows_per_task <= 100


def test_uniqueness_check_limits_rows_per_task_and_preserves_session_config(
    spark, twenty_tasks_of_rows
):
    def get_settings():
        return [
            spark.conf.get(f"spark.sql.{name}")
            for name in ("shuffle.partitions", coalesce_setting)
        ]

    coalesce_setting = "adaptive.coalescePartitions.enabled"
    original_settings = get_settings()
    with measured(spark) as metrics:
        results = collect_sorted(key_uniqueness_check(spark, twenty_tasks_of_rows))
    assert len(results) == 12
    assert [rule for rule in results if rule[1]] == [
        ("raw_id", 2000, 0, 0),
        ("raw_lineage", 2000, 10, 10),
    ]
    assert 0 < metrics.most_rows_per_task <= 100
    assert get_settings() == original_settings


def test_uniqueness_check_does_not_aggregate_keys_in_scan_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sirenhouse.operators.counting.ROWS_PER_TASK", 100)
    export_path = write_export(
        tmp_path, ems_raw=[raw_row(n, source_row_num=min(n, 1000)) for n in range(2000)]
    )
    with measured(spark) as metrics:
        results = collect_sorted(key_uniqueness_check(spark, export_path))
    assert [rule for rule in results if rule[1]] == [
        ("raw_id", 2000, 0, 0),
        ("raw_lineage", 2000, 1, 999),
    ]
    assert {
        stage.peakExecutionMemory()
        for stage in metrics.stages
        if stage.inputRecords() > 100
    } == {0}
    assert 0 < metrics.most_rows_per_task <= 100


def test_broadcast_size_check_does_not_coalesce_cached_batch_into_one_task(spark):
    batch_df = spark.range(1000).repartition(16, "id").persist()
    try:
        batch_df.count()
        with measured(spark) as metrics:
            assert fits_broadcast(batch_df.distinct().selectExpr("string(id) AS key"))
    finally:
        batch_df.unpersist()
    assert {stage.numTasks() for stage in metrics.stages if stage.inputBytes()} == {16}


def test_column_profile_limits_values_per_task(spark, twenty_tasks_of_rows):
    with measured(spark) as metrics:
        profile = collect_sorted(
            raw_column_profile(spark, twenty_tasks_of_rows),
            "field_name",
            "distinct_values",
            "top_rows",
        )
    assert ("primary_symptom", 1999, 2) in profile
    assert 0 < metrics.most_rows_per_task <= 150


def test_bulk_load_into_existing_run_recomputes_summary_without_indexing(
    spark, warehouse, in_bulk, monkeypatch
):
    monkeypatch.setattr("sirenhouse.sources.indexes.MOST_UNINDEXED_ROWS", 3)
    rows = [
        clean_row(row_id, record_hash=digest)
        for row_id, digest in enumerate(random_hashes(5), start=1)
    ]
    for batch in (rows[:2], rows[2:]):
        warehouse.commit(
            warehouse.stage_append(CLEAN, make_table_df(spark, CLEAN, batch))
        )
        run_load(warehouse, LoadOptions(gold_only=True))
    assert collect_sorted(warehouse.read(DAILY_SUMMARY), "total_incidents") == [(5,)]
    assert not any(piece.index for piece in warehouse.pieces(CLEAN).values())


@pytest.mark.parametrize("history, is_indexed", [(10, False), (100, True)])
def test_bulk_load_indexes_history_only_when_much_larger_than_input(
    spark, tmp_path, in_bulk, monkeypatch, history, is_indexed
):
    monkeypatch.setattr("sirenhouse.sources.indexes.MOST_UNINDEXED_ROWS", 5)
    rows = [
        raw_row(1),
        raw_row(2, incident_county="Birch"),
        raw_row(3, incident_county="Birch"),
    ]
    hashes = [record_hash(rows[0]), *random_hashes(history)]
    clean_rows = [
        clean_row(row_id, record_hash=digest)
        for row_id, digest in enumerate(hashes, start=1)
    ]
    warehouse = Warehouse.sandbox(
        spark, write_export(tmp_path, ems_raw=rows, ems_clean=clean_rows)
    )
    run_load(warehouse, LoadOptions(silver_only=True))
    assert collect_sorted(
        warehouse.read_above(CLEAN, len(clean_rows)), "bronze_id"
    ) == [(2,)]
    assert any(piece.index for piece in warehouse.pieces(CLEAN).values()) == is_indexed


def test_streaming_ingest_does_not_launch_one_task_per_file(spark, tmp_path):
    files_per_batch = max(40, 5 * spark.sparkContext.defaultParallelism)
    lines = [
        {"file_name": f"{file_no}.csv", "line_no": line_no, "line_text": "text"}
        for file_no in range(2 * files_per_batch)
        for line_no in (1, 2)
    ]
    with measured(spark) as metrics:
        assert (
            stream_bronze_ingest(
                spark, write_export(tmp_path, feed_lines=lines)
            ).count()
            == 2 * files_per_batch
        )
    assert max(stage.numTasks() for stage in metrics.stages) < files_per_batch
