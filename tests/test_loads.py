"""End-to-end load tests: stored output, idempotency, batching and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sirenhouse.jobs.drills import (
    DrillStopError,
    FaultInjectingWarehouse,
    gold_restart,
    load_retry_step_log,
    silver_restart,
    stop_and_restart,
)
from sirenhouse.jobs.gold_loads import denormalize_facts
from sirenhouse.jobs.silver_loads import run_silver_catch_up
from sirenhouse.monitoring.reconciliation import (
    run_volume_reconciliation,
    step_count_reconciliation,
    summary_fact_reconciliation,
)
from sirenhouse.monitoring.runs import run_restart_plan
from sirenhouse.plans.bookmark import SILVER_JOB, read_bookmark, read_bookmarks
from sirenhouse.plans.options import ConflictingOptionsError, LoadOptions
from sirenhouse.plans.preview import preview_load
from sirenhouse.plans.runner import load_files, run_load
from sirenhouse.plans.steps import logged_step, retry
from sirenhouse.quality.integrity import (
    fact_foreign_key_check,
    key_uniqueness_check,
    required_value_check,
)
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import DIMENSIONS, VALUE_COLUMNS, read_dimension_members
from sirenhouse.tables import (
    CLEAN,
    DAILY_SUMMARY,
    DIM_DATE,
    FACT,
    LAYER_TABLES,
    LOAD_BOOKMARKS,
    RAW,
    REJECT,
    RUN_AUDIT,
    STEP_LOG,
)
from tests.building import (
    clean_row,
    write_landing_file,
    make_csv_line,
    raw_row,
    collect_sorted,
    write_export,
)

OVERNIGHT_LINE = make_csv_line(
    incident_county="Birch", injury_flg="no", unit_left_scene_dt="3/2/2025 0:15"
)
MONDAY_FILE = (
    make_csv_line(),
    OVERNIGHT_LINE,
    make_csv_line(incident_county=" alder "),
    make_csv_line(incident_dt="soon"),
)
# One redelivered record and one corrected record.
TUESDAY_FILE = (OVERNIGHT_LINE, make_csv_line(primary_symptom="Knee pain"))
# Two commits for bronze, and three each for silver and gold, including their step log entries.
COMMITS_PER_LOAD = 8


@pytest.fixture(scope="module")
def after_monday(spark, tmp_path_factory):
    """Return the root path of a warehouse with Monday's file loaded."""
    base_dir = tmp_path_factory.mktemp("monday")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    load_files(
        warehouse, write_landing_file(base_dir / "landing", "monday.csv", *MONDAY_FILE)
    )
    return warehouse.root


@pytest.fixture
def loaded(spark, after_monday):
    return Warehouse.sandbox(spark, after_monday)


@pytest.fixture
def tuesday(tmp_path):
    return write_landing_file(tmp_path / "landing", "tuesday.csv", *TUESDAY_FILE)


def sizes(warehouse):
    return [warehouse.read(table).count() for table in (RAW, REJECT, CLEAN, FACT)]


def snapshot_layers(warehouse):
    """Return the contents of the layers, excluding generated IDs, surrogate keys and load timestamps."""
    return [
        collect_sorted(warehouse.read(CLEAN).drop("silver_id", "run_id", "load_utc")),
        collect_sorted(warehouse.read(REJECT).drop("reject_id", "run_id", "load_utc")),
        collect_sorted(
            denormalize_facts(warehouse, warehouse.read(FACT)).drop(
                "encounter_key", "run_id"
            )
        ),
        collect_sorted(
            read_dimension_members(warehouse),
            "dim_name",
            *VALUE_COLUMNS,
            "unknown_flag"
        ),
        collect_sorted(warehouse.read(DIM_DATE)),
        collect_sorted(warehouse.read(DAILY_SUMMARY).drop("run_id", "load_utc")),
        read_bookmark(warehouse),
    ]


def steps(warehouse):
    columns = (
        "step_log_id",
        "step_name",
        "step_status",
        "rows_in",
        "rows_out",
        "rows_reject",
    )
    return [entry[1:] for entry in collect_sorted(warehouse.read(STEP_LOG), *columns)]


def test_initial_load_populates_all_layers(loaded):
    assert sizes(loaded) == [4, 1, 2, 2]
    facts_df = denormalize_facts(loaded, loaded.read(FACT))
    assert collect_sorted(
        facts_df,
        "source_row_number",
        "incident_county",
        "injury_flg",
        "destination_type",
    ) == [
        (1, "Alder", "Y", "UNKNOWN"),
        (2, "Birch", "N", "UNKNOWN"),
    ]
    assert collect_sorted(loaded.read(DIM_DATE)) == [
        (20250301, date(2025, 3, 1), 2025, 1, 3, 1, 7, "Saturday", "March", True),
        (20250302, date(2025, 3, 2), 2025, 1, 3, 2, 1, "Sunday", "March", True),
    ]
    unknown_members_df = read_dimension_members(loaded).filter(col("unknown_flag") == 1)
    assert collect_sorted(unknown_members_df, "dim_name", "member_key") == sorted(
        (dim.name, 1) for dim in DIMENSIONS
    )


def test_run_id_propagates_to_all_tables_and_audit_spans_all_steps(loaded):
    run = loaded.read(RUN_AUDIT).first()
    assert (run.file_name, run.run_status, run.rows_bronze, run.rows_rejected) == (
        "monday.csv",
        "SUCCESS",
        4,
        1,
    )
    for table in (RAW, CLEAN, REJECT, FACT, DAILY_SUMMARY, STEP_LOG):
        assert set(collect_sorted(loaded.read(table), "run_id")) == {(run.run_id,)}
    assert steps(loaded) == [
        ("SILVER_LOAD", "SUCCESS", 4, 2, 1),
        ("GOLD_LOAD", "SUCCESS", 2, 2, 0),
    ]
    for step in loaded.read(STEP_LOG).collect():
        assert run.started_utc <= step.started_utc <= step.ended_utc <= run.ended_utc


def test_reloading_same_file_appends_only_raw_rows_and_rejects(loaded, tmp_path):
    members_before = collect_sorted(read_dimension_members(loaded))
    load_files(loaded, write_landing_file(tmp_path, "monday.csv", *MONDAY_FILE))
    assert sizes(loaded) == [8, 2, 2, 2]
    assert collect_sorted(read_dimension_members(loaded)) == members_before


def test_delta_file_appends_changed_records_and_passes_quality_checks(
    spark, loaded, tuesday
):
    facts_before = collect_sorted(loaded.read(FACT))
    members_before = collect_sorted(read_dimension_members(loaded))
    load_files(loaded, tuesday)

    assert sizes(loaded) == [6, 1, 3, 3]
    assert set(facts_before) < set(collect_sorted(loaded.read(FACT)))
    assert (
        len(set(collect_sorted(read_dimension_members(loaded))) ^ set(members_before))
        == 1
    )
    assert set(
        collect_sorted(fact_foreign_key_check(spark, loaded.root), "orphan_rows")
    ) == {(0,)}
    assert set(
        collect_sorted(key_uniqueness_check(spark, loaded.root), "surplus_rows")
    ) == {(0,)}
    assert set(
        collect_sorted(step_count_reconciliation(spark, loaded.root), "verdict")
    ) == {("MATCH",)}
    assert set(
        collect_sorted(run_volume_reconciliation(spark, loaded.root), "balanced")
    ) == {(True,)}
    assert set(
        collect_sorted(summary_fact_reconciliation(spark, loaded.root), "agrees")
    ) == {(True,)}
    assert set(
        collect_sorted(required_value_check(spark, loaded.root), "violations")
    ) == {(0,)}


def test_full_refresh_matches_incremental_loads(loaded, tuesday):
    load_files(loaded, tuesday)
    incremental_snapshot = snapshot_layers(loaded)
    run_load(loaded, LoadOptions(full_refresh=True))
    assert snapshot_layers(loaded) == incremental_snapshot

    run_load(loaded, LoadOptions(full_refresh=True, silver_only=True))
    run_load(loaded)
    assert snapshot_layers(loaded) == incremental_snapshot


def test_load_without_new_data_writes_only_log_entries(loaded):
    pieces_before = [loaded.pieces(table) for table in LAYER_TABLES]
    run_id = run_load(loaded, run_id=" {0F8FAD5B-D9CB-469F-A165-70867728950E} ")
    assert run_id == "0f8fad5b-d9cb-469f-a165-70867728950e"
    assert [loaded.pieces(table) for table in LAYER_TABLES] == pieces_before
    assert steps(loaded)[2:] == [
        ("SILVER_LOAD", "SUCCESS", 0, 0, 0),
        ("GOLD_LOAD", "SUCCESS", 2, 0, 0),
    ]


def test_skipped_summary_is_backfilled_by_next_load(loaded, tuesday):
    def get_total_incidents():
        return loaded.read(DAILY_SUMMARY).select(F.sum("total_incidents")).first()[0]

    load_files(loaded, tuesday, LoadOptions(with_summary=False))
    assert get_total_incidents() == 2
    run_load(loaded)
    assert get_total_incidents() == 3


def test_run_status_is_running_until_both_steps_complete(loaded, tuesday):
    load_files(loaded, tuesday, LoadOptions(silver_only=True), load_id="tuesday")
    assert collect_sorted(loaded.read(RUN_AUDIT), "run_status") == [
        ("RUNNING",),
        ("SUCCESS",),
    ]
    load_files(loaded, tuesday, load_id="tuesday")
    assert collect_sorted(loaded.read(RUN_AUDIT), "run_status") == [
        ("SUCCESS",),
        ("SUCCESS",),
    ]
    assert sizes(loaded) == [6, 1, 3, 3]


def test_separate_silver_and_gold_loads_complete_run(spark, loaded, tuesday):
    load_files(loaded, tuesday, LoadOptions(silver_only=True, batch_size=1))
    run_load(Warehouse.open(spark, loaded.root), LoadOptions(gold_only=True))

    audit_df = Warehouse.open(spark, loaded.root).read(RUN_AUDIT)
    assert collect_sorted(audit_df, "run_status", "rows_rejected") == [
        ("SUCCESS", 0),
        ("SUCCESS", 1),
    ]
    assert (
        collect_sorted(run_restart_plan(spark, loaded.root), "next_action")
        == [("NONE",)] * 2
    )
    assert set(
        collect_sorted(step_count_reconciliation(spark, loaded.root), "verdict")
    ) == {("MATCH",)}


def test_retry_drill_counts_all_existing_clean_rows(spark, after_monday):
    assert collect_sorted(
        load_retry_step_log(spark, after_monday),
        "step_log_id",
        "step_status",
        "rows_in",
        "rows_out",
    ) == [
        (1, "SUCCESS", 0, 0),
        (2, "FAILED", 0, 0),
        (3, "SUCCESS", 2, 0),
    ]


@pytest.mark.parametrize(
    "drill, step_name", [(silver_restart, "SILVER_LOAD"), (gold_restart, "GOLD_LOAD")]
)
def test_restart_drill_fails_once_then_succeeds(
    spark, tmp_path, monkeypatch, drill, step_name
):
    def spy_stop_and_restart(*args):
        restarted.append(stop_and_restart(*args))
        return restarted[0]

    restarted = []
    monkeypatch.setattr("sirenhouse.jobs.drills.stop_and_restart", spy_stop_and_restart)
    drill(
        spark,
        write_export(
            tmp_path, ems_raw=[raw_row(1), raw_row(2)], ems_clean=[clean_row(1)]
        ),
    )
    assert [entry[:2] for entry in steps(restarted[0])] == [
        (step_name, "FAILED"),
        (step_name, "SUCCESS"),
    ]


def test_each_reported_batch_commits_its_bookmark(spark, tmp_path):
    class SpyWarehouse(Warehouse):
        def commit(self, *changes, **kwargs):
            super().commit(*changes, **kwargs)
            if any(change.table == LOAD_BOOKMARKS for change in changes):
                bookmarks.append((read_bookmark(self),))

    bookmarks = []
    export = write_export(tmp_path, ems_raw=[raw_row(i**2) for i in range(1, 10)])
    assert (
        collect_sorted(
            run_silver_catch_up(SpyWarehouse.sandbox(spark, export), 2),
            "bookmark_after",
        )
        == bookmarks
    )
    assert bookmarks == [(4,), (16,), (36,), (64,), (81,)]


def test_load_on_existing_export_adds_no_orphaned_date_keys(spark, samples):
    def count_orphans(location):
        return collect_sorted(
            fact_foreign_key_check(spark, location).filter(
                "key_column LIKE '%date_key'"
            ),
            "orphan_rows",
        )

    export = str(samples / "sf0.001")
    warehouse = Warehouse.sandbox(spark, export)
    run_load(warehouse)
    assert count_orphans(warehouse.root) == count_orphans(export)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Bypasses `except Exception` handlers, so the failure is never recorded."""


class CrashingWarehouse(Warehouse):
    commits_left = 1

    def commit(self, *changes, **kwargs):
        if not self.commits_left:
            raise SimulatedCrash
        self.commits_left -= 1
        super().commit(*changes, **kwargs)


@pytest.fixture(scope="module")
def uninterrupted(spark, after_monday, tmp_path_factory):
    """Return a snapshot of the layers after an uninterrupted load of Tuesday's file."""
    warehouse = Warehouse.sandbox(spark, after_monday)
    initial_version = warehouse.version
    load_files(
        warehouse,
        write_landing_file(
            tmp_path_factory.mktemp("landing"), "tuesday.csv", *TUESDAY_FILE
        ),
    )
    assert warehouse.version - initial_version == COMMITS_PER_LOAD
    return snapshot_layers(warehouse)


def crash_point(commits):
    is_between_data_and_bookmark_commits = commits == 4
    return pytest.param(
        commits,
        marks=() if is_between_data_and_bookmark_commits else pytest.mark.thorough,
    )


@pytest.mark.parametrize(
    "commits", [crash_point(commits) for commits in range(1, COMMITS_PER_LOAD)]
)
def test_load_resumes_after_crash(spark, after_monday, uninterrupted, tuesday, commits):
    crashing_warehouse = CrashingWarehouse.sandbox(spark, after_monday)
    crashing_warehouse.commits_left = commits
    with pytest.raises(SimulatedCrash):
        load_files(crashing_warehouse, tuesday, load_id="tuesday")

    restarted = Warehouse.open(spark, crashing_warehouse.root)
    load_files(restarted, tuesday, load_id="tuesday")
    assert snapshot_layers(restarted) == uninterrupted
    assert collect_sorted(restarted.read(RUN_AUDIT), "run_status", "rows_bronze") == [
        ("SUCCESS", 2),
        ("SUCCESS", 4),
    ]


def test_failed_step_commits_no_data_and_marks_run_failed(spark, after_monday, tuesday):
    warehouse = FaultInjectingWarehouse.sandbox(spark, after_monday)
    warehouse.stop_before = FACT
    with pytest.raises(DrillStopError):
        load_files(warehouse, tuesday)

    assert sizes(warehouse) == [6, 1, 3, 2]
    assert steps(warehouse)[-1] == ("GOLD_LOAD", "FAILED", 0, 0, 0)
    failed_runs_df = warehouse.read(RUN_AUDIT).filter(col("run_status") == "FAILED")
    assert collect_sorted(failed_runs_df, "file_name", "error_message") == [
        ("tuesday.csv", "DrillStopError: stopped before fact_encounter was committed")
    ]


def test_failed_full_refresh_leaves_star_schema_unchanged(spark, after_monday):
    warehouse = FaultInjectingWarehouse.sandbox(spark, after_monday)
    warehouse.stop_before = FACT
    pieces_before = [warehouse.pieces(table) for table in LAYER_TABLES]
    with pytest.raises(DrillStopError):
        run_load(warehouse, LoadOptions(gold_only=True, full_refresh=True))
    assert [warehouse.pieces(table) for table in LAYER_TABLES] == pieces_before


def test_batch_size_does_not_change_the_result(spark, rough_export):
    unbatched, batched = (Warehouse.sandbox(spark, rough_export) for _ in range(2))
    expected_bookmarks = read_bookmarks(unbatched) | {
        SILVER_JOB: unbatched.last_id(RAW)
    }
    run_load(unbatched, LoadOptions(silver_only=True))
    run_load(
        batched, LoadOptions(silver_only=True, batch_size=300, batches_per_commit=2)
    )

    assert len(batched.pieces(REJECT)) > len(unbatched.pieces(REJECT))
    assert snapshot_layers(batched) == snapshot_layers(unbatched)
    assert read_bookmarks(batched) == expected_bookmarks


def test_preview_counts_match_rows_added_by_load(spark, rough_export):
    def count_rows():
        tables = {"clean": CLEAN, "reject": REJECT, "fact": FACT}
        member_counts = dict(
            read_dimension_members(warehouse).groupBy("dim_name").count().collect()
        )
        return member_counts | {
            target: warehouse.read(table).count() for target, table in tables.items()
        }

    warehouse = Warehouse.sandbox(spark, rough_export)
    version = warehouse.version
    counts_before = count_rows()
    preview = dict(preview_load(warehouse).collect())
    assert Warehouse.open(spark, warehouse.root).version == version
    run_load(warehouse)
    assert preview == {
        target: count - counts_before[target] for target, count in count_rows().items()
    }
    assert set(collect_sorted(preview_load(warehouse), "rows_to_add")) == {(0,)}


@pytest.mark.parametrize("batches_per_commit", [1, 10])
def test_keep_batch_repeats_deduplicates_only_across_batches(
    spark, tmp_path, batches_per_commit
):
    counties = ["Alder", "Alder", "Birch", "Birch", "Cedar", "Cedar"]
    rows = [
        raw_row(index * 10, incident_county=county)
        for index, county in enumerate(counties, start=1)
    ]
    warehouse = Warehouse.sandbox(spark, write_export(tmp_path, ems_raw=rows))
    run_load(
        warehouse,
        LoadOptions(
            keep_batch_repeats=True, batch_size=3, batches_per_commit=batches_per_commit
        ),
    )
    assert collect_sorted(warehouse.read(FACT), "source_row_number") == [
        (10,),
        (20,),
        (30,),
        (50,),
        (60,),
    ]


def test_rejects_conflicting_or_invalid_options(warehouse):
    with pytest.raises(ConflictingOptionsError):
        LoadOptions(silver_only=True, gold_only=True)
    with pytest.raises(ValueError, match="positive"):
        LoadOptions(batch_size=0)
    with pytest.raises(ValueError, match="UUID"):
        run_load(warehouse, run_id="tonight")
    assert warehouse.version == 0


def test_running_step_is_logged_as_started(spark, warehouse):
    with logged_step(warehouse, "SILVER_LOAD", "run-a"):
        assert steps(Warehouse.open(spark, warehouse.root)) == [
            ("SILVER_LOAD", "STARTED", None, None, None)
        ]
    assert steps(warehouse) == [("SILVER_LOAD", "SUCCESS", 0, 0, 0)]


@pytest.mark.parametrize(
    "error, expected_waits",
    [
        (TimeoutError(), [5, 10, 20]),
        (RuntimeError("ExecutorLostFailure"), [5, 10, 20]),
        (ValueError("a bug"), []),
    ],
)
def test_retries_only_transient_errors_with_exponential_backoff(
    monkeypatch, error, expected_waits
):
    def raise_error():
        raise error

    waits = []
    monkeypatch.setattr("sirenhouse.plans.steps.sleep", waits.append)
    with pytest.raises(type(error)):
        retry(raise_error, attempts=4, first_wait_secs=5)
    assert waits == expected_waits
