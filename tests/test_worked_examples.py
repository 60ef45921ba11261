"""Tests for reports and checks against hand-computed results on small synthetic inputs: ties, nulls and boundaries."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from sirenhouse import feed
from sirenhouse.catalog import QUERIES
from sirenhouse.plans.bookmark import SILVER_JOB
from tests.building import (
    LOAD_TIME,
    clean_row,
    fact_row,
    raw_row,
    record_hash,
    collect_sorted,
    write_export,
)

SATURDAY = MARCH = date(2025, 3, 1)
INCIDENT, NOTIFIED, ON_SCENE, AT_PATIENT, LEFT, ARRIVED = feed.TIMESTAMP_COLUMNS
SERVICE_LEVEL_COLUMN = "provider_type_service_level"


class QueryExample(NamedTuple):
    tables: dict
    expected: list[tuple]
    where: str = "true"


def timestamp_at(minutes=0, seconds=0.0):
    return datetime(2025, 3, 1, 10) + timedelta(minutes=minutes, seconds=seconds)


def key(day_offset=0):
    return int(f"{SATURDAY + timedelta(day_offset):%Y%m%d}")


def build_numbered_rows(row_factory, rows):
    return [
        row_factory(row_id, **overrides)
        for row_id, overrides in enumerate(rows, start=1)
    ]


def raw_tables(*rows):
    return {"ems_raw": build_numbered_rows(raw_row, rows)}


def clean_tables(*rows):
    return {"ems_clean": build_numbered_rows(clean_row, rows)}


def star_schema_tables(*facts):
    """Build fact and dimension rows. Dimension foreign keys default to 1; key 9 has no matching dimension row."""
    members_by_dim = {
        "county": ["Alder", "Birch"],
        "disposition": ["Admitted", "Home"],
        "destination_type": ["Hospital"],
    }
    symptoms = [
        ("Pain", "Injury"),
        ("Pain", "Stroke"),
        ("cough", "Injury"),
        ("Rash", ""),
        ("UNKNOWN", "UNKNOWN"),
    ]
    provider = {
        "provider_type_structure": "County",
        "provider_type_service": "Ground",
        "unknown_flag": 0,
    }
    return {
        "fact_encounter": build_numbered_rows(fact_row, facts),
        "dim_lookup": [
            {
                "dim_name": dim_name,
                "member_key": member_key,
                "member_name": name,
                "unknown_flag": 0,
            }
            for dim_name, members in members_by_dim.items()
            for member_key, name in enumerate(members, start=1)
        ],
        "dim_complaint": [
            {
                "complaint_key": member_key,
                "chief_complaint_dispatch": name,
                "unknown_flag": 0,
            }
            for member_key, name in enumerate(["Fall", "Faint"], start=1)
        ],
        "dim_symptom": [
            dict(
                symptom_key=member_key,
                primary_symptom=name,
                provider_impression_primary=impression,
                unknown_flag=member_key // 5,
            )
            for member_key, (name, impression) in enumerate(symptoms, start=1)
        ],
        "dim_provider": [
            provider
            | {"provider_key": 1, SERVICE_LEVEL_COLUMN: None, "is_current": False}
        ],
    }


def scene_time_rows(*minutes, **overrides):
    return [{"provider_to_scene_mins": value} | overrides for value in minutes]


def reject_row(run_id, source_row_num=1, error_type="MISSING_COUNTY"):
    return {
        "run_id": run_id,
        "file_name": "a.csv",
        "source_row_num": source_row_num,
        "error_type": error_type,
    }


def audit_row(run_id, rows_bronze=None, started_utc=LOAD_TIME):
    return {
        "run_id": run_id,
        "rows_bronze": rows_bronze,
        "started_utc": started_utc,
        "run_status": "SUCCESS",
    }


def step_log_row(step_name, status="SUCCESS", secs=None, **overrides):
    ended_utc = None if secs is None else timestamp_at(seconds=secs)
    return (
        dict(
            run_id="run-a",
            step_name=step_name,
            step_status=status,
            started_utc=timestamp_at(),
            ended_utc=ended_utc,
        )
        | overrides
    )


def mark(last_bronze_id, job_name=SILVER_JOB):
    return {"load_marks": [{"job_name": job_name, "last_bronze_id": last_bronze_id}]}


def agency_row(month, service_level):
    provider = {"provider_type_structure": "County", "provider_type_service": "Ground"}
    return provider | {
        INCIDENT: month and datetime(2024, month, 15),
        SERVICE_LEVEL_COLUMN: service_level,
    }


def naloxone_rows(day_offset, case_count):
    return [
        {"incident_date_key": key(day_offset), "naloxone_given_flg": "Y"}
    ] * case_count


DEFAULT_RECORD_HASH = record_hash(raw_row(1))
LATER_LOAD_TIME = LOAD_TIME + timedelta(hours=1)

REPORT_EXAMPLES = {
    "star_report": QueryExample(
        star_schema_tables(
            *scene_time_rows(-2, 7, injury_flg="Y"),
            {"injury_flg": "y"},
            {"incident_date_key": 20250230, "county_key": 9},
        ),
        [
            (None, None, "UNKNOWN", "Fall", None, "Hospital", 1, 0, 0, 0, None),
            (2025, 1, "Alder", "Fall", None, "Hospital", 3, 2, 0, 0, 2.5),
        ],
    ),
    "date_role_volumes": QueryExample(
        star_schema_tables(
            {"left_scene_date_key": key(1), "arrived_destination_date_key": key(1)},
            {"unit_notified_date_key": key(), "left_scene_date_key": 20250332},
        ),
        [
            (SATURDAY, "Saturday", True, 2, 1, 0, 0, 0, 0, 1),
            (date(2025, 3, 2), "Sunday", True, 0, 0, 0, 0, 1, 1, 0),
        ],
    ),
    "flag_rate_rollup": QueryExample(
        star_schema_tables(
            {"injury_flg": "Y"},
            {},
            *[{"county_key": 2, "injury_flg": "N"}] * 3,
            {"incident_date_key": 0},
        ),
        [
            ("ALL", None, None, None, 5, 1, 0.25, 0, None, 0, None),
            ("COUNTY", 2025, 3, "Alder", 2, 1, 1.0, 0, None, 0, None),
            ("COUNTY", 2025, 3, "Birch", 3, 0, 0.0, 0, None, 0, None),
            ("MONTH", 2025, 3, None, 5, 1, 0.25, 0, None, 0, None),
            ("YEAR", 2025, None, None, 5, 1, 0.25, 0, None, 0, None),
        ],
    ),
    # 1 January is 59 days before 1 March.
    "daily_volume_trend": QueryExample(
        star_schema_tables(
            *(
                {"incident_date_key": key(-days)}
                for days in (0, 6, 7, 28, 59, 60, 364, 364, 365)
            ),
            *naloxone_rows(-27, 1),
        ),
        [("Alder", SATURDAY, 1, 0, 0, 2, 4, 1, 2, 6)],
        where="incident_date = '2025-03-01'",
    ),
    "hourly_demand_profile": QueryExample(
        clean_tables(
            {INCIDENT: None, "record_hash": "A"},
            {"record_hash": "A"},
            {INCIDENT: timestamp_at(59, 59), "naloxone_given_flg": "Y"},
            {INCIDENT: datetime(2025, 3, 2)},
            {"incident_county": None},
        ),
        [
            (None, 7, 10, 1, 0, 1.0),
            ("Alder", 1, 0, 1, 0, 0.5),
            ("Alder", 7, 10, 1, 1, 0.5),
        ],
    ),
    "peak_busy_units": QueryExample(
        clean_tables(
            {NOTIFIED: timestamp_at(-1430), ARRIVED: timestamp_at(10)},
            {
                NOTIFIED: timestamp_at(0),
                LEFT: timestamp_at(5),
                ARRIVED: timestamp_at(30),
            },
            {NOTIFIED: timestamp_at(10), LEFT: timestamp_at(20)},
            {NOTIFIED: timestamp_at(15), ARRIVED: timestamp_at(15)},
            {NOTIFIED: timestamp_at(1), ARRIVED: timestamp_at(1441, 1)},
        ),
        [
            ("Alder", date(2025, 2, 28), 1, 1, timestamp_at(-1430)),
            ("Alder", SATURDAY, 2, 2, timestamp_at(0)),
        ],
    ),
    "response_times_by_county": QueryExample(
        star_schema_tables(
            *scene_time_rows(-1, 2, 3, 4, 5, 6, 7, 8, 9, 57, None),
            {"provider_to_destination_mins": 3, "county_key": 9},
        ),
        [
            ("Alder", MARCH, "SCENE", 10, -1, 5, 9, 57, 10.0),
            ("UNKNOWN", MARCH, "DESTINATION", 1, 3, 3, 3, 3, 3.0),
        ],
    ),
    # The medians are 4 in Alder and 20 in Birch.
    "response_times_by_provider": QueryExample(
        star_schema_tables(
            *scene_time_rows(4, 4, 9),
            *scene_time_rows(5, incident_date_key=key(2)),
            *scene_time_rows(20, None, county_key=2),
        ),
        [
            ("County", "Ground", None, False, 1, 5, 5, 1, 1.0),
            ("County", "Ground", None, True, 4, 4, 20, 1, 0.25),
        ],
    ),
    "milestone_intervals": QueryExample(
        clean_tables(
            {
                INCIDENT: timestamp_at(0, 0.9),
                NOTIFIED: timestamp_at(0, 1.1),
                AT_PATIENT: timestamp_at(9),
            },
            {NOTIFIED: timestamp_at(2), ON_SCENE: timestamp_at(1)},
            {NOTIFIED: timestamp_at(0)},
        ),
        [("Alder", "DISPATCH", 3, 0, 1, 120), ("Alder", "TRAVEL", 0, 1, None, None)],
    ),
    "provider_level_as_of": QueryExample(
        clean_tables(
            agency_row(1, None),
            agency_row(2, "b"),
            agency_row(2, "C"),
            agency_row(3, None),
            agency_row(4, "b"),
            agency_row(None, "D"),
            {},
        ),
        [
            (1, None, "C", "b"),
            (2, "b", "C", "b"),
            (3, "C", "C", "b"),
            (4, None, "C", "b"),
            (5, "b", "b", "b"),
            (6, "D", None, None),
            (7, None, None, None),
        ],
    ),
    "disposition_pairs": QueryExample(
        star_schema_tables(
            {"injury_flg": "Y"},
            *[{"disposition_hospital_key": 9}] * 3,
            {"disposition_ed_key": 2},
        ),
        [
            ("Hospital", "Admitted", "Admitted", 1, 1, 0.25),
            ("Hospital", "Admitted", "UNKNOWN", 3, 0, 0.75),
            ("Hospital", "Home", "Admitted", 1, 0, 1.0),
        ],
    ),
    "naloxone_surge_weeks": QueryExample(
        star_schema_tables(
            *naloxone_rows(1, 12),
            *naloxone_rows(2, 3),
            *naloxone_rows(16, 4),
            *naloxone_rows(58, 2),
            naloxone_rows(58, 1)[0] | {"record_hash": fact_row(1)["record_hash"]},
        ),
        [
            ("Alder", date(2025, 2, 24), 12, 0.0, True, 1),
            ("Alder", date(2025, 3, 3), 3, 1.5, True, 2),
            ("Alder", date(2025, 3, 17), 4, 1.875, True, 1),
            ("Alder", date(2025, 4, 28), 2, 0.875, False, 0),
        ],
    ),
    "top_symptoms_per_county": QueryExample(
        star_schema_tables(
            *({"symptom_key": member_key} for member_key in (1, 2, 3, 4, 5, 9)),
            *[{"county_key": 2}] * 4,
        ),
        [
            ("Alder", 2025, 1, "Pain", 2, 0.5, 0.75),
            ("Alder", 2025, 2, "Rash", 1, 0.25, 0.125),
            ("Alder", 2025, 3, "cough", 1, 0.25, 0.125),
            ("Birch", 2025, 1, "Pain", 4, 1.0, 0.75),
        ],
    ),
    "dispatch_impression_mix": QueryExample(
        star_schema_tables(
            *({"symptom_key": member_key} for member_key in (1, 3, 4, 5, 9)),
            *[{"complaint_key": 2, "symptom_key": 2, "naloxone_given_flg": "Y"}] * 2,
            {"complaint_key": 9},
        ),
        [("Faint", "Stroke", 2, 2, 1.0, 2.0), ("Fall", "Injury", 2, 0, 1.0, 2.0)],
    ),
}

MONITORING_EXAMPLES = {
    "reject_rate_by_run": QueryExample(
        {
            "ems_reject": [
                reject_row("a"),
                reject_row("A"),
                reject_row("a", 2, "INVALID_INJURY_FLG"),
                reject_row("b"),
                reject_row("c"),
            ],
            "run_audit": [
                audit_row("a", 2),
                audit_row("A", 4),
                audit_row("b", 0),
                audit_row("d", 9),
            ],
        },
        [
            ("a", "a.csv", "INVALID_INJURY_FLG", 1, 3, 4, 0.25, 0.75),
            ("a", "a.csv", "MISSING_COUNTY", 2, 3, 4, 0.5, 0.75),
            ("b", "a.csv", "MISSING_COUNTY", 1, 1, 0, None, None),
            ("c", "a.csv", "MISSING_COUNTY", 1, 1, None, None, None),
        ],
    ),
    "run_restart_plan": QueryExample(
        {
            "run_audit": [
                audit_row("RUN-A"),
                audit_row("run-b") | {"run_status": "RUNNING"},
                audit_row("RUN-B"),
                audit_row("run-c"),
            ],
            "run_step_log": [
                step_log_row("SILVER_LOAD", step_log_id=2),
                step_log_row("SILVER_LOAD", "FAILED", step_log_id=1),
                step_log_row("GOLD_LOAD", run_id="run-d"),
            ],
        },
        [
            ("run-a", "SUCCESS", "SUCCESS", None, 2, 1, "RUN_GOLD"),
            ("run-b", "RUNNING", None, None, 0, 0, "RELOAD_FILE"),
            ("run-c", "SUCCESS", None, None, 0, 0, "RUN_SILVER"),
            ("run-d", None, None, "SUCCESS", 1, 0, "CHECK_AUDIT"),
        ],
    ),
    "step_duration_report": QueryExample(
        {
            "run_audit": [audit_row("run-a", 7)],
            "run_step_log": [
                *(
                    step_log_row("GOLD_LOAD", secs=secs, rows_out=1)
                    for secs in (1.5, 4, -1)
                ),
                step_log_row("GOLD_LOAD", "FAILED", 99, rows_out=50),
                step_log_row("GOLD_LOAD", "STARTED"),
            ],
        },
        [
            (MARCH, "BRONZE_LOAD", 1, 0, 1, 7, None, None, None),
            (MARCH, "GOLD_LOAD", 5, 1, 1, 3, 1.5, 4.0, 4.0),
        ],
    ),
    "bookmark_backlog": QueryExample(
        {
            "ems_raw": [
                raw_row(5, load_utc=LATER_LOAD_TIME),
                raw_row(90, run_id="RUN-A"),
            ],
            **mark(90, "other"),
        },
        [(SILVER_JOB, 0, 2, 2, 5, LOAD_TIME, 90), ("other", 90, 0, 0, None, None, 90)],
    ),
    "late_arrival_report": QueryExample(
        clean_tables(
            *(
                {INCIDENT: LATER_LOAD_TIME - timedelta(days)}
                for days in (-1, 1, 1, 2, 7, 8, 30, 31, 365, 366)
            ),
            {INCIDENT: None},
        ),
        [
            (MARCH, "FUTURE", 1, 0.1, 1, -1),
            (MARCH, "MONTH", 2, 0.2, 2, 30),
            (MARCH, "OLDER", 1, 0.1, 1, 366),
            (MARCH, "PROMPT", 2, 0.2, 1, 1),
            (MARCH, "WEEK", 2, 0.2, 2, 7),
            (MARCH, "YEAR", 2, 0.2, 2, 365),
        ],
    ),
    "unknown_member_rates": QueryExample(
        star_schema_tables(
            {"symptom_key": 5}, {"symptom_key": 9}, *[{"run_id": "RUN-A"}] * 2
        ),
        [
            ("RUN-A", "symptom", 2, 0, 0, 0.0, 0.25),
            ("run-a", "symptom", 2, 1, 1, 0.5, 0.25),
        ],
        where="role_name = 'symptom'",
    ),
    "run_volume_reconciliation": QueryExample(
        raw_tables({}, {}, {}, {"incident_county": "Birch"}, {}, {"run_id": "run-b"})
        | clean_tables(
            *[
                {
                    "run_id": "RUN-A",
                    "source_row_num": 1,
                    "record_hash": DEFAULT_RECORD_HASH,
                }
            ]
            * 2
        )
        | {
            "ems_reject": [reject_row("run-a", 1), reject_row("run-a", 2)],
            "run_audit": [audit_row("RUN-A", 5), audit_row("run-b", 1)],
        }
        | mark(4),
        [("run-a", 5, 1, 1, 1, 1, 1, 5, False), ("run-b", 1, 0, 0, 1, 0, 0, 1, True)],
    ),
    "summary_fact_reconciliation": QueryExample(
        star_schema_tables({"injury_flg": "Y"}, {"county_key": 9}, {"county_key": 2})
        | clean_tables(
            {}, {"incident_county": None}, {INCIDENT: None}, {"run_id": "RUN-A"}
        ),
        [
            ("run-a", SATURDAY, "Alder", 1, 1, 0, 1, 0, 0, False),
            ("run-a", SATURDAY, "Birch", 0, 1, 0, 0, 0, 0, False),
            ("run-a", SATURDAY, "UNKNOWN", 1, 1, 0, 0, 0, 0, True),
        ],
    ),
    "step_count_reconciliation": QueryExample(
        clean_tables({}, {}, {"run_id": "run-b"})
        | {
            "ems_reject": [reject_row("RUN-A")],
            "run_step_log": [
                *[step_log_row("SILVER_LOAD", rows_out=1)] * 2,
                step_log_row("SILVER_LOAD", "FAILED", rows_out=9),
                step_log_row("GOLD_LOAD", rows_out=2),
            ],
        },
        [
            ("run-a", "CLEAN", 2, 2, "MATCH"),
            ("run-a", "FACT", 2, 0, "ABSENT"),
            ("run-a", "REJECT", 0, 1, "MISMATCH"),
            ("run-b", "CLEAN", None, 1, "UNLOGGED"),
            ("run-b", "FACT", None, 0, "NOT_RUN"),
            ("run-b", "REJECT", None, 0, "NOT_RUN"),
        ],
    ),
    "record_lineage": QueryExample(
        raw_tables(
            {},
            {"source_row_num": 1, "load_utc": LATER_LOAD_TIME},
            {"run_id": "run-b"},
            *[{"run_id": "run-c", "load_utc": LATER_LOAD_TIME}] * 2,
        )
        | clean_tables(
            {"run_id": "RUN-A", "record_hash": DEFAULT_RECORD_HASH}, {"run_id": "run-z"}
        )
        | star_schema_tables(
            {"record_hash": "other"}, *[{"record_hash": DEFAULT_RECORD_HASH}] * 2
        )
        | {
            "run_audit": [
                audit_row("run-a", started_utc=LATER_LOAD_TIME),
                audit_row("RUN-A"),
            ]
        },
        [
            (1, "run-a", "a.csv", 1, 1, 2, LOAD_TIME, 2),
            (2, "run-z", "a.csv", 2, None, None, None, 0),
        ],
    ),
}

QUALITY_EXAMPLES = {
    "raw_column_profile": QueryExample(
        raw_tables(
            *(
                {"incident_county": county}
                for county in (None, "", "  ", "a", " a  ", "B", "B", "\ta")
            )
        ),
        [
            ("destination_type", 8, 0, 0, 0, 0, None, None, 0),
            ("incident_county", 1, 2, 5, 1, 3, 4, "B", 2),
        ],
        where="field_name IN ('incident_county', 'destination_type')",
    ),
    "conversion_loss_report": QueryExample(
        raw_tables(
            *scene_time_rows("x", incident_county=""),
            *scene_time_rows("-3", " ", "12.5", "1e2", "7"),
        ),
        [
            ("run-a", "provider_to_destination_mins", 0, 0, None, None),
            ("run-a", "provider_to_scene_mins", 4, 2, 0.5, 4),
        ],
        where="field_name LIKE '%mins'",
    ),
    "reject_recurring_values": QueryExample(
        raw_tables(
            {"injury_flg": " x"},
            {"injury_flg": "x", "run_id": "run-b", "load_utc": LATER_LOAD_TIME},
            {"injury_flg": "a"},
            {"injury_flg": "X"},
            {"injury_flg": "x", "incident_county": None},
        ),
        [
            ("INVALID_INJURY_FLG", 1, "x", 2, 2, LOAD_TIME, LATER_LOAD_TIME, 0.5),
            ("INVALID_INJURY_FLG", 2, "X", 1, 1, LOAD_TIME, LOAD_TIME, 0.25),
            ("INVALID_INJURY_FLG", 3, "a", 1, 1, LOAD_TIME, LOAD_TIME, 0.25),
            ("MISSING_COUNTY", 1, "", 1, 1, LOAD_TIME, LOAD_TIME, 1.0),
        ],
    ),
    "county_spelling_variants": QueryExample(
        raw_tables(
            *(
                {"incident_county": county}
                for county in ["Alder", " elder"] * 10
                + ["lder", "Adler", "Aldr", "aldr"]
            )
        ),
        [("LDER", 1, "ALDER", 10)],
    ),
    "key_uniqueness_check": QueryExample(
        clean_tables(*({"record_hash": row_hash} for row_hash in "AAAaBB"))
        | {
            "dim_symptom": [
                {"symptom_key": 1, "primary_symptom": ""},
                {"symptom_key": 2},
            ]
        },
        [("clean_hash", 6, 2, 3), ("clean_id", 6, 0, 0), ("symptom", 2, 1, 1)],
        where="checked_rows > 0",
    ),
    "required_value_check": QueryExample(
        clean_tables(
            {"incident_county": "\t"},
            {"incident_county": " ", "injury_flg": "y"},
            {"record_hash": "a" * 64},
        )
        | star_schema_tables({"incident_date_key": None}, {"incident_date_key": 0}),
        [
            ("ems_clean", "incident_county", 3, 1, 2),
            ("ems_clean", "injury_flg", 3, 1, 2),
            ("ems_clean", "record_hash", 3, 1, 3),
            ("fact_encounter", "incident_date_key", 2, 1, 1),
        ],
        where="violations > 0",
    ),
    "dim_width_check": QueryExample(
        clean_tables(
            *(
                {"incident_county": county}
                for county in ("\N{AMBULANCE}" * 100, " " * 101, " " * 101, None)
            )
        ),
        [
            ("incident_county", 100, 101, 2, 1, 1, 2),
            ("primary_symptom", 255, None, 0, 0, 0, None),
        ],
        where="field_name IN ('incident_county', 'primary_symptom')",
    ),
    "milestone_consistency_check": QueryExample(
        clean_tables(
            {
                NOTIFIED: timestamp_at(0),
                ON_SCENE: timestamp_at(3),
                "provider_to_scene_mins": 5,
            },
            {
                NOTIFIED: timestamp_at(0),
                ON_SCENE: timestamp_at(7, 1),
                "provider_to_scene_mins": 5,
            },
            {
                NOTIFIED: timestamp_at(9),
                LEFT: timestamp_at(8),
                ARRIVED: timestamp_at(6),
                "provider_to_destination_mins": 1,
            },
            {INCIDENT: timestamp_at(0, 0.9), NOTIFIED: timestamp_at(0, 0.1)},
        ),
        [
            (2, "SCENE_MINS", "run-a", -121),
            (3, "DESTINATION_MINS", "run-a", 180),
            (3, "OUT_OF_ORDER", "run-a", 180),
        ],
    ),
    "record_fingerprint": QueryExample(
        raw_tables(
            {"injury_flg": "YES"},
            {},
            {"incident_county": " ALDER", "destination_type": "", "run_id": "run-b"},
        ),
        [
            (1, record_hash(raw_row(1, injury_flg="YES")), 1, 1),
            (2, DEFAULT_RECORD_HASH, 2, 2),
            (3, DEFAULT_RECORD_HASH, 2, 2),
        ],
    ),
    "run_overlap": QueryExample(
        raw_tables(
            *(
                {"run_id": run_id, "incident_county": county}
                for run_id, county in "ax ax bx by cx cX cx cy".split()
            )
        ),
        [
            ("b", "a", 1, 1, 2, 0.5, False),
            ("c", "a", 3, 1, 4, 0.75, True),
            ("c", "b", 1, 1, 4, 0.25, True),
        ],
    ),
    "respelled_duplicates": QueryExample(
        clean_tables(
            {"record_hash": "A"},
            {"record_hash": "A"},
            {"incident_county": "ALDER"},
            *[{"primary_symptom": "", "record_hash": "B"}] * 2,
        ),
        [(1, 1, 3, 2, False), (2, 1, 3, 2, True), (3, 1, 3, 2, True)],
    ),
    "encounter_revision_history": QueryExample(
        clean_tables(
            {NOTIFIED: timestamp_at(1), "record_hash": "A"},
            {NOTIFIED: timestamp_at(1), "record_hash": "A", "injury_flg": "N"},
            {
                NOTIFIED: timestamp_at(1),
                "injury_flg": "Y",
                "primary_symptom": "",
                "load_utc": LATER_LOAD_TIME,
            },
            {NOTIFIED: timestamp_at(1), "injury_flg": "Y", "primary_symptom": ""},
            {},
            {},
        ),
        [
            (1, 1, 1, LOAD_TIME, LATER_LOAD_TIME, False, None),
            (3, 1, 2, LATER_LOAD_TIME, LOAD_TIME, False, 2),
            (4, 1, 3, LOAD_TIME, None, True, 0),
            (5, 5, 1, LOAD_TIME, None, True, None),
            (6, 6, 1, LOAD_TIME, None, True, None),
        ],
    ),
    "encounter_version_clusters": QueryExample(
        clean_tables(
            {},
            {NOTIFIED: timestamp_at(1)},
            {"record_hash": "A"},
            {
                NOTIFIED: timestamp_at(1),
                ON_SCENE: timestamp_at(2),
                AT_PATIENT: timestamp_at(3),
                LEFT: timestamp_at(4),
            },
            {
                "record_hash": "A",
                ON_SCENE: timestamp_at(2),
                AT_PATIENT: timestamp_at(3),
                LEFT: timestamp_at(4),
            },
        ),
        [
            (1, 1, 1, True),
            (2, 2, 4, False),
            (3, 2, 4, False),
            (4, 2, 4, False),
            (5, 2, 4, True),
        ],
    ),
}
EXAMPLES = REPORT_EXAMPLES | MONITORING_EXAMPLES | QUALITY_EXAMPLES


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Return a completed future per selected query. Queries run concurrently because none saturates the cores alone."""

    def run_query(name):
        export = write_export(base_dir / name, **EXAMPLES[name].tables)
        return collect_sorted(QUERIES[name](spark, export).filter(EXAMPLES[name].where))

    base_dir = tmp_path_factory.mktemp("examples")
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    assert answers[name].result() == EXAMPLES[name].expected
