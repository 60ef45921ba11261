"""Test timestamp, minute and flag parsing, validation and record hashing. Malformed inputs are synthetic."""

import random
from datetime import date, datetime, timedelta
from uuid import UUID

import pytest
from pyspark.sql.functions import collect_list

from sirenhouse import feed
from sirenhouse.functions.records import (
    error_type,
    fingerprint,
    is_valid,
    with_typed_values,
)
from sirenhouse.functions.text import blank_to_null, name_guid, parse_flag, read_minutes
from sirenhouse.functions.times import (
    date_key,
    hour_start,
    is_time,
    key_date,
    to_microseconds,
    read_time,
    parse_timestamps,
    to_whole_seconds,
)
from sirenhouse.tables import CLEAN, RAW
from tests.building import (
    clean_row,
    make_df,
    raw_row,
    record_hash,
    make_table_df,
    collect_sorted,
)

VALID_TIMESTAMPS = {
    "2024-01-02": datetime(2024, 1, 2),
    " 2024-01-02 03:04:05  ": datetime(2024, 1, 2, 3, 4, 5),
    "2024-01-02t03:04:05.499": datetime(2024, 1, 2, 3, 4, 5),
    "2024-12-31T23:59:59.5": datetime(2025, 1, 1),
    "1969-12-31 23:59:58.50": datetime(1969, 12, 31, 23, 59, 59),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "0001-01-01": datetime.min,
    "1582-10-10": datetime(1582, 10, 10),
    "2/29/2024": datetime(2024, 2, 29),
    "1/2/2024 3:04": datetime(2024, 1, 2, 3, 4),
    "01/02/2024 12:04:05": datetime(2024, 1, 2, 12, 4, 5),
    "1/2/2024 12:04 am": datetime(2024, 1, 2, 0, 4),
    "1/2/2024 12:04 PM": datetime(2024, 1, 2, 12, 4),
    "1/2/2024 1:12:12 AM": datetime(2024, 1, 2, 1, 12, 12),
    "12/31/9999 11:59:59 PM": datetime(9999, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "  ",
        "bad",
        "2024",
        "12:30",
        "20240102",
        "2024-1-2",
        "2024-01-02 03:04",
        "2024-01-02 3:04:05",
    ),
    *(
        "2023-02-29",
        "2/30/2024",
        "13/1/2024",
        "0000-01-01",
        "1/2/24",
        "1/2/2024 24:00",
        "1/2/2024 3:60",
    ),
    *(
        "1/2/2024 0:04 AM",
        "1/2/2024 13:04 PM",
        "1/2/2024 3:04PM",
        "1/2/2024 3:04:05.1",
        "2024-01-02 03:04:60",
    ),
    *(
        "2024-01-02 03:04:05.1234",
        "2024-01-02T03:04:05Z",
        "2024-01-02\n",
        "\t2024-01-02",
        "9999-12-31 23:59:59.5",
    ),
    "\N{ARABIC-INDIC DIGIT ONE}/2/2024",
]


def apply_conversion(spark, convert, inputs):
    return dict(
        make_df(spark, given=inputs).select("given", convert("given")).collect()
    )


@pytest.mark.parametrize(
    "read",
    [read_time, lambda text: parse_timestamps(text)[0]],
    ids=["alone", "in an array"],
)
def test_parses_supported_timestamp_formats(spark, read):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    assert apply_conversion(spark, read, expected) == expected


def test_validation_accepts_only_parseable_timestamps(spark):
    expected = dict.fromkeys(VALID_TIMESTAMPS, True) | dict.fromkeys(
        INVALID_TIMESTAMPS, False
    )
    assert apply_conversion(spark, is_time, expected) == expected


def test_random_timestamps_round_trip_in_every_format(spark):
    rng, expected = random.Random(1), {}
    for _ in range(1000):
        ts = datetime.min + timedelta(seconds=rng.randrange(9998 * 365 * 86400))
        date_str = f"{ts.month}/{ts.day}/{ts.year:04}"
        millis = rng.randrange(1000)
        expected[ts.isoformat(" ")] = ts
        expected[f"{ts.isoformat()}.{millis:03}"] = ts + timedelta(
            seconds=millis >= 500
        )
        expected[f"{date_str} {ts.hour}:{ts:%M}"] = ts.replace(second=0)
        expected[
            f"{date_str} {ts.hour % 12 or 12}:{ts:%M:%S} {'PM' if ts.hour >= 12 else 'AM'}"
        ] = ts
    assert apply_conversion(spark, read_time, expected) == expected


def test_parses_minutes(spark):
    valid = {
        "5": 5,
        " 5 ": 5,
        "+5": 5,
        "-3": -3,
        "007": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        "12.5",
        "12.",
        "1e2",
        "1,000",
        "n/a",
        "2147483648",
        "\t5",
        "5\n",
        "-",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_conversion(spark, read_minutes, expected) == expected


@pytest.mark.parametrize("marker", [None, "X"])
def test_parses_flags(spark, marker):
    expected = {
        **dict.fromkeys(["Y", "yes", " 1", "TRUE ", "t"], "Y"),
        **dict.fromkeys(["n", "NO", "0", "false", "F"], "N"),
        **dict.fromkeys([None, "", "   "]),
        **dict.fromkeys(["maybe", "2", "\tY"], marker),
    }
    assert (
        apply_conversion(spark, lambda text: parse_flag(text, marker), expected)
        == expected
    )


def test_trimming_removes_only_spaces(spark):
    expected = {
        "  a b ": "a b",
        " \ta\N{NO-BREAK SPACE} ": "\ta\N{NO-BREAK SPACE}",
        "   ": None,
        None: None,
    }
    assert apply_conversion(spark, blank_to_null, expected) == expected


def test_converts_between_dates_and_date_keys(spark):
    valid = {
        2024_02_29: date(2024, 2, 29),
        1_01_01: date.min,
        9999_12_31: date.max,
        1582_10_10: date(1582, 10, 10),
    }
    expected = valid | dict.fromkeys(
        [None, 0, 1231, -2024_01_01, 2023_02_29, 2024_13_01, 2024_01_00, 2**31 - 1]
    )
    assert apply_conversion(spark, key_date, expected) == expected
    assert apply_conversion(spark, date_key, valid.values()) == {
        day: key for key, day in valid.items()
    }


def test_wall_clock_arithmetic_ignores_dst(spark):
    row = clean_row(
        1,
        incident_dttm=datetime(2024, 3, 10, 1, 30),
        load_utc=datetime(2024, 3, 10, 2, 30, 0, 750_001),
    )
    result_df = make_table_df(spark, CLEAN, [row]).select(
        to_whole_seconds("load_utc") - to_whole_seconds("incident_dttm"),
        to_microseconds("load_utc") - to_microseconds("incident_dttm"),
        hour_start("load_utc"),
    )
    assert tuple(result_df.first()) == (3600, 3_600_750_001, datetime(2024, 3, 10, 2))


def test_error_type_is_first_failed_validation_rule(spark):
    invalid_values = {
        "incident_dt": "soon",
        "incident_county": " ",
        **dict.fromkeys(feed.FLAG_FIELDS, "maybe"),
    }
    rows = [
        raw_row(start, **dict(list(invalid_values.items())[start:]))
        for start in range(len(invalid_values) + 1)
    ]
    result_df = make_table_df(spark, RAW, rows).select(
        "bronze_id", error_type().alias("error"), is_valid().alias("valid")
    )
    assert collect_sorted(result_df) == [
        *((index, error, False) for index, error in enumerate(feed.RULE_FIELDS)),
        (5, None, True),
    ]


def test_unparseable_milestones_and_minutes_become_null_without_rejecting_row(spark):
    raw_df = make_table_df(
        spark,
        RAW,
        [raw_row(1, unit_left_scene_dt="later", provider_to_scene_mins="7.5")],
    )
    typed_row = with_typed_values(raw_df.filter(is_valid())).first()
    assert (typed_row.unit_left_scene_dttm, typed_row.provider_to_scene_mins) == (
        None,
        None,
    )
    assert typed_row.unit_notified_by_dispatch_dttm == datetime(2025, 3, 1, 10, 1)


def test_fingerprint_hashes_unicode_text_without_truncation(spark):
    symptoms = [
        None,
        " Straße ",
        "\N{AMBULANCE}",
        "ǆ ı",
        "a|b",
        "x" * 9000 + "1",
        "x" * 9000 + "2",
    ]
    rows = [
        raw_row(index, primary_symptom=symptom)
        for index, symptom in enumerate(symptoms)
    ]
    hashed_df = make_table_df(spark, RAW, rows).select(
        "bronze_id", fingerprint().alias("record_hash")
    )
    assert collect_sorted(hashed_df) == list(enumerate(map(record_hash, rows)))


def test_fingerprint_ignores_lineage_case_and_padding_but_not_value_format(spark):
    duplicates = [
        raw_row(1),
        raw_row(2, run_id="run-b", incident_county=" ALDER ", destination_type=""),
    ]
    reformatted = [
        raw_row(3, injury_flg="YES"),
        raw_row(4, incident_dt="3/1/2025 10:00"),
    ]
    groups_df = (
        make_table_df(spark, RAW, duplicates + reformatted)
        .groupBy(fingerprint())
        .agg(collect_list("bronze_id").alias("ids"))
    )
    assert sorted(sorted(group.ids) for group in groups_df.collect()) == [
        [1, 2],
        [3],
        [4],
    ]


def test_name_guids_are_deterministic_and_well_formed(spark):
    guids = apply_conversion(spark, name_guid, ["a", "b"])
    assert guids == apply_conversion(spark, name_guid, ["b", "a"])
    assert guids["a"] != guids["b"]
    assert all(
        str(UUID(guid)) == guid and UUID(guid).version == 3 for guid in guids.values()
    )
