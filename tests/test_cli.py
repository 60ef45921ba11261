"""Test the CLI and the export it writes for BI tools."""

import pytest

from sirenhouse.catalog import QUERIES
from sirenhouse.cli import main
from sirenhouse.reports.export import current_export_path
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import AGENCY_HISTORY, FACT, RUN_AUDIT
from tests.building import (
    clean_row,
    write_landing_file,
    fact_row,
    make_csv_line,
    raw_row,
    collect_sorted,
    write_export,
)


def test_load_watch_and_query(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    output = str(tmp_path / "report")
    main(
        [
            "load",
            root,
            "--landing",
            write_landing_file(tmp_path / "first", "a.csv", make_csv_line()),
        ],
        spark,
    )
    watch_dir = write_landing_file(
        tmp_path / "watched", "b.csv", make_csv_line(incident_county="Birch")
    )
    for _ in range(2):
        main(["watch", root, watch_dir, str(tmp_path / "checkpoint")], spark)
    main(["check", root], spark)
    main(["history", root, "--since", "2025-03-15"], spark)
    main(["query", root, "star_report", "--output", output], spark)

    assert collect_sorted(spark.read.parquet(output), "county_name", "encounters") == [
        ("Alder", 1),
        ("Birch", 1),
    ]
    warehouse = Warehouse.open(spark, root)
    assert collect_sorted(warehouse.read(RUN_AUDIT), "file_name") == [
        ("a.csv",),
        ("b.csv",),
    ]
    assert collect_sorted(warehouse.read(AGENCY_HISTORY), "incident_county") == [
        ("Alder",),
        ("Birch",),
    ]


def test_check_fails_and_reports_constraint_violations(spark, tmp_path):
    with pytest.raises(SystemExit, match="^UNIQUE raw_lineage: 1 rows$"):
        main(
            [
                "check",
                write_export(
                    tmp_path, ems_raw=[raw_row(1), raw_row(2, source_row_num=1)]
                ),
            ],
            spark,
        )


def test_dry_run_prints_counts_without_committing(spark, tmp_path, capsys):
    main(["load", write_export(tmp_path, ems_raw=[raw_row(1)]), "--dry-run"], spark)
    assert "|clean|1|" in capsys.readouterr().out.replace(" ", "")
    assert Warehouse.open(spark, str(tmp_path)).version == 0


def test_export_replaces_previous_export_and_is_partitioned_by_month(spark, tmp_path):
    facts = [
        fact_row(1),
        fact_row(2, incident_date_key=None),
        fact_row(3, record_hash=fact_row(1)["record_hash"]),
    ]
    root = write_export(tmp_path / "warehouse", fact_encounter=facts)
    curated_dir = tmp_path / "curated"
    main(["export", root, str(curated_dir)], spark)
    main(["repair", root, "purge-duplicates"], spark)
    main(["export", root, str(curated_dir)], spark)

    assert Warehouse.open(spark, root).read(FACT).count() == 2
    export_path = current_export_path(spark, str(curated_dir))
    assert collect_sorted(spark.read.parquet(export_path), "encounter_key") == [
        (1,),
        (2,),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{export_path}/incident_month=2025-03-01"), "encounter_key"
    ) == [(1,)]


def test_failed_final_rename_preserves_previous_export(spark, tmp_path, monkeypatch):
    def failing_rename(*_):
        raise OSError("stopped")

    curated_dir = str(tmp_path / "curated")
    main(
        [
            "export",
            write_export(tmp_path / "earlier", fact_encounter=[fact_row(1)]),
            curated_dir,
        ],
        spark,
    )
    monkeypatch.setattr("sirenhouse.sources.folders.Folders.rename", failing_rename)
    with pytest.raises(OSError, match="stopped"):
        main(
            [
                "export",
                write_export(tmp_path / "later", fact_encounter=[fact_row(2)]),
                curated_dir,
            ],
            spark,
        )
    assert collect_sorted(
        spark.read.parquet(current_export_path(spark, curated_dir)), "encounter_key"
    ) == [(1,)]


def test_summarise_and_inspect_select_runs_by_id(spark, tmp_path):
    root = write_export(
        tmp_path / "warehouse", ems_clean=[clean_row(1), clean_row(2, run_id="run-b")]
    )
    main(["summarise", root, "--runs", "RUN-B"], spark)
    main(
        [
            "inspect",
            root,
            "--runs",
            "run-a",
            "Run-B",
            "--output",
            str(tmp_path / "found"),
        ],
        spark,
    )
    result_df = spark.read.parquet(str(tmp_path / "found"))
    assert collect_sorted(result_df, "run_id", "silver_id", "summary_incidents") == [
        ("run-a", 1, 0),
        ("run-b", 2, 1),
    ]


@pytest.mark.parametrize(
    "switches", [["--silver-only", "--gold-only"], ["--dry-run", "--full-refresh"]]
)
def test_conflicting_flags_fail_before_any_write(tmp_path, switches):
    with pytest.raises(SystemExit) as exc_info:
        main(["load", str(tmp_path), *switches])
    assert exc_info.value.code == 2
    assert not list(tmp_path.iterdir())


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _description in entries] == list(QUERIES)
