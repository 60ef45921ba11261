"""Test sketch-based reports against exact counts."""

from collections import Counter, defaultdict

import pytest

from sirenhouse.plain_sql import plain_sql
from sirenhouse.reports.estimates import (
    QUANTILES,
    approx_distinct_records,
    approx_frequent_symptoms,
    approx_response_percentiles,
)
from sirenhouse.tables import RAW
from tests.building import raw_row, read_rows, record_hash, collect_sorted, write_export
from tests.comparing import query_duckdb


@pytest.fixture(params=["rough", "largest sample", "empty"])
def location(request, rough_export, samples, tmp_path):
    if request.param == "empty":
        return write_export(tmp_path)
    return rough_export if request.param == "rough" else str(samples / "sf0.1")


def test_percentile_rank_error_is_within_half_a_percent(spark, location):
    groups = query_duckdb(
        location,
        f"""WITH {plain_sql("star")}
            SELECT county_name, year(incident_date), list(provider_to_scene_mins) FROM star
            WHERE incident_date IS NOT NULL AND provider_to_scene_mins IS NOT NULL GROUP BY ALL""",
    )
    minutes_by_group = {(county, year): values for county, year, values in groups}
    report = approx_response_percentiles(spark, location).collect()

    assert sorted(row[:3] for row in report) == sorted(
        (*group, len(values)) for group, values in minutes_by_group.items()
    )
    for row in report:
        values = minutes_by_group[row.county_name, row.cal_year]
        assert row.p50_mins <= row.p90_mins <= row.p99_mins
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def test_distinct_count_error_is_within_five_percent(spark, location):
    hashes_by_month = defaultdict(list)
    for row in read_rows(location, RAW):
        hashes_by_month[row["load_utc"].date().replace(day=1)].append(record_hash(row))

    expected, cumulative_hashes = [], set()
    for month, hashes in sorted(hashes_by_month.items()):
        cumulative_hashes.update(hashes)
        estimates = (
            pytest.approx(len(hash_set), rel=0.05, abs=2)
            for hash_set in (set(hashes), cumulative_hashes)
        )
        expected.append((month, len(hashes), *estimates))
    assert collect_sorted(approx_distinct_records(spark, location)) == expected


def assert_lists_the_frequent_symptoms(spark, location):
    counts = Counter(
        (row["primary_symptom"] or "").strip(" ").upper()
        for row in read_rows(location, RAW)
    )
    del counts[""]
    total = counts.total()
    report = approx_frequent_symptoms(spark, location).collect()

    reported_symptoms = {row.symptom for row in report}
    assert len(reported_symptoms) == len(report)
    assert reported_symptoms >= {
        symptom for symptom, count in counts.items() if count >= 0.005 * total
    }
    for row in report:
        assert counts[row.symptom] >= 0.004 * total
        assert abs(row.est_rows - counts[row.symptom]) <= max(0.001 * total, 1)
        assert row.total_rows == total


def test_frequent_symptoms(spark, location):
    assert_lists_the_frequent_symptoms(spark, location)


def test_frequent_symptoms_when_long_tail_exceeds_sketch_capacity(spark, tmp_path):
    symptoms = (
        ["just frequent"] * 300
        + ["just rare"] * 239
        + [f"text {number}" for number in range(59_461)]
    )
    rows = (
        raw_row(index, primary_symptom=symptom)
        for index, symptom in enumerate(symptoms)
    )
    assert_lists_the_frequent_symptoms(spark, write_export(tmp_path, ems_raw=rows))


def test_empty_warehouse_has_no_frequent_symptoms(spark, warehouse):
    warehouse.commit()
    assert approx_frequent_symptoms(spark, warehouse.root).isEmpty()
