"""Model tests: holdout accuracy against simple baselines, data leakage and synthetic scenarios."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from sirenhouse.models.drift import feed_drift_alerts
from sirenhouse.models.encounters import naloxone_use_model, scene_time_model
from sirenhouse.models.forecast import daily_volume_forecast
from sirenhouse.models.symptoms import store_symptom_mapping, symptom_text_conformance
from sirenhouse.plain_sql import plain_sql
from sirenhouse.plans.options import LoadOptions
from sirenhouse.plans.runner import run_load
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import CLEAN, DIM_SYMPTOM, FACT, RAW
from tests.building import (
    LOAD_TIME,
    clean_row,
    fact_row,
    raw_row,
    read_rows,
    collect_sorted,
    write_export,
)
from tests.comparing import query_duckdb

SCORING_START = datetime(2024, 10, 1)
ENCOUNTER_MODELS = [
    (naloxone_use_model, "probability", 1),
    (scene_time_model, "predicted_mins", 180),
]


@pytest.fixture(scope="module")
def flooded_sample(samples, tmp_path_factory):
    """The largest sample, and half as many copies of one untypical encounter."""
    rows = read_rows(samples / "sf0.1", CLEAN)
    outlier = {
        "incident_dttm": datetime(2024, 5, 1),
        "naloxone_given_flg": "Y",
        "provider_to_scene_mins": 170,
    }
    duplicates = [
        rows[0] | outlier | {"silver_id": -i} for i in range(1, len(rows) // 2)
    ]
    return write_export(tmp_path_factory.mktemp("flooded"), ems_clean=rows + duplicates)


def training_and_scored(spark, samples, location, model, label_filter):
    """Return baseline training rows and scored rows. Baselines use the unmodified sample regardless of `location`."""
    clean = pd.read_parquet(samples / "sf0.1" / "ems_clean.parquet").query(label_filter)
    scored = model(spark, location).toArrow().to_pandas()
    return clean[clean.incident_dttm < SCORING_START], clean.merge(
        scored, on="silver_id"
    )


@pytest.fixture(params=["as it is", "flooded"])
def location(request, samples, flooded_sample):
    return flooded_sample if request.param == "flooded" else str(samples / "sf0.1")


def area_under_curve(scores, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def group_means(target, training_groups, scoring_groups):
    means = target.groupby(training_groups.fillna("")).mean()
    return scoring_groups.fillna("").map(means).fillna(target.mean())


def test_naloxone_model_beats_complaint_rate_baseline(spark, samples, location):
    label_filter = "naloxone_given_flg in ('Y', 'N')"
    training, scored = training_and_scored(
        spark, samples, location, naloxone_use_model, label_filter
    )
    complaints = training.chief_complaint_dispatch, scored.chief_complaint_dispatch
    baseline = group_means(training.naloxone_given_flg == "Y", *complaints)
    is_positive = scored.reported_flg == "Y"
    assert area_under_curve(scored.probability, is_positive) > area_under_curve(
        baseline, is_positive
    )


def test_scene_time_model_beats_county_mean_baseline(spark, samples, location):
    label_filter = "0 <= provider_to_scene_mins <= 180"
    training, scored = training_and_scored(
        spark, samples, location, scene_time_model, label_filter
    )
    baseline = group_means(
        training.provider_to_scene_mins,
        training.incident_county,
        scored.incident_county,
    )
    assert (scored.predicted_mins - scored.actual_mins).abs().mean() < (
        baseline - scored.actual_mins
    ).abs().mean()


@pytest.mark.parametrize("model, column, highest", ENCOUNTER_MODELS)
def test_scores_all_holdout_rows_without_target_leakage(
    spark, rough_export, tmp_path, model, column, highest
):
    rows = read_rows(rough_export, CLEAN)
    holdout_ids = {
        row["silver_id"]
        for row in rows
        if (row["incident_dttm"] or datetime.min) >= SCORING_START
    }
    outcome = {
        "naloxone_given_flg": "Y",
        "injury_flg": "N",
        "provider_to_scene_mins": 99,
        "unit_left_scene_dttm": None,
    }
    altered = write_export(
        tmp_path,
        ems_clean=(
            row | outcome if row["silver_id"] in holdout_ids else row for row in rows
        ),
    )

    scores = collect_sorted(model(spark, rough_export), "silver_id", column)
    assert [silver_id for silver_id, _ in scores] == sorted(holdout_ids)
    assert all(0 <= score <= highest for _, score in scores)
    assert dict(
        collect_sorted(model(spark, altered), "silver_id", column)
    ) == pytest.approx(dict(scores), abs=1e-9)


@pytest.mark.parametrize("model, column, highest", ENCOUNTER_MODELS)
def test_scores_rows_without_training_data(spark, tmp_path, model, column, highest):
    (row,) = model(spark, write_export(tmp_path, ems_clean=[clean_row(1)])).collect()
    assert 0 < row[column] < highest


def test_forecast_beats_trailing_mean_and_reports_correct_actuals(spark, samples):
    location = str(samples / "sf0.1")
    daily_rows = query_duckdb(
        location,
        f"WITH {plain_sql('star')} SELECT county_name, incident_date, count(*) FROM star GROUP BY ALL",
    )
    counts = {(county, day): count for county, day, count in daily_rows if day}
    start = date(2023, 11, 1)
    counties = {county for county, day in counts if date(2022, 11, 1) <= day < start}
    lookback_dates = [start - timedelta(offset) for offset in range(1, 29)]
    baseline = {
        county: sum(counts.get((county, day), 0) for day in lookback_dates) / 28
        for county in counties
    }

    rows = daily_volume_forecast(spark, location).collect()
    keys = [
        (county, start + timedelta(offset))
        for county in counties
        for offset in range(28)
    ]
    assert sorted((*row[:2], row.actual) for row in rows) == sorted(
        (*key, counts.get(key, 0)) for key in keys
    )
    actual = [row.actual for row in rows]
    assert math.dist([row.forecast for row in rows], actual) < math.dist(
        [baseline[row[0]] for row in rows], actual
    )


def test_forecast_learns_weekly_seasonality_without_lookahead(spark, tmp_path):
    def write_facts(name, days):
        facts = (
            fact_row(key, incident_date_key=int(f"{day:%Y%m%d}"))
            for key, day in enumerate(days)
        )
        return write_export(tmp_path / name, fact_encounter=facts)

    training_dates = [date(2022, 11, 1) + timedelta(offset) for offset in range(365)]
    history = [
        day for day in training_dates for _ in range(60 if day.weekday() == 5 else 30)
    ]
    forecast = collect_sorted(
        daily_volume_forecast(spark, write_facts("past", history)),
        "forecast_date",
        "forecast",
    )
    assert len(forecast) == 28
    assert all(
        value == pytest.approx(60 if day.weekday() == 5 else 30, rel=0.05)
        for day, value in forecast
    )

    export_with_future = write_facts("future", history + [date(2023, 11, 1)] * 500)
    assert (
        collect_sorted(
            daily_volume_forecast(spark, export_with_future),
            "forecast_date",
            "forecast",
        )
        == forecast
    )


@pytest.mark.parametrize(
    "copies", [0, 60_000], ids=["steady", "one record sent countless times"]
)
def test_forecast_beats_trailing_mean_on_large_seasonal_history(
    spark, tmp_path, copies
):
    days = pd.date_range("2022-11-01", periods=365 + 28)
    counties = range(1, 31)
    weekly = np.array([1.0, 0.9, 0.9, 1.05, 1.2, 1.1, 0.85])[days.dayofweek]
    yearly = 1 + 0.15 * np.cos(2 * np.pi * days.dayofyear / 365)
    counts = np.random.default_rng(3).poisson(
        np.outer([80 / county for county in counties], weekly * yearly)
    )
    counts[0, 100] += copies
    date_keys = days.strftime("%Y%m%d").astype(int)
    export = write_export(
        tmp_path,
        dim_lookup=(
            {"dim_name": "county", "member_key": key, "member_name": f"{key:02}"}
            for key in counties
        ),
        fact_encounter=(
            fact
            for (county, day), count in np.ndenumerate(counts)
            for fact in [
                {"county_key": counties[county], "incident_date_key": date_keys[day]}
            ]
            * count
        ),
    )

    rows = collect_sorted(
        daily_volume_forecast(spark, export), "county_name", "forecast_date", "forecast"
    )
    forecast = np.reshape([value for _, _, value in rows], (len(counties), 28))
    trailing_mean = counts[:, 337:365].mean(axis=1, keepdims=True)
    actual = counts[:, 365:]
    assert counts[:, :365].sum() > 100_000
    assert np.linalg.norm(forecast - actual) < np.linalg.norm(trailing_mean - actual)


@pytest.mark.parametrize("days_active, per_day", [(7, 300), (28, 50), (180, 50)])
def test_forecast_adapts_to_newly_active_county(spark, tmp_path, days_active, per_day):
    date_keys = (
        pd.date_range("2022-11-01", periods=365 + 28).strftime("%Y%m%d").astype(int)
    )
    counts = np.random.default_rng(4).poisson(3, (11, len(date_keys)))
    counts[0] = per_day * (np.arange(len(date_keys)) >= 365 - days_active)
    export = write_export(
        tmp_path,
        dim_lookup=(
            {"dim_name": "county", "member_key": key, "member_name": f"{key:02}"}
            for key in range(11)
        ),
        fact_encounter=(
            fact
            for (county, day), count in np.ndenumerate(counts)
            for fact in [{"county_key": county, "incident_date_key": date_keys[day]}]
            * count
        ),
    )
    rows = collect_sorted(
        daily_volume_forecast(spark, export), "county_name", "forecast_date", "forecast"
    )
    forecast = np.reshape([value for _, _, value in rows], (11, 28))
    trailing_mean = counts[:, 337:365].mean(axis=1, keepdims=True)
    actual = counts[:, 365:]
    assert np.linalg.norm(forecast - actual) <= 1.1 * np.linalg.norm(
        trailing_mean - actual
    )


def test_drift_alerts_flag_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(5)
    runs = {f"normal-{i}": (rng.randrange(180, 220), {}) for i in range(20)} | {
        "truncated": (12, {}),
        "new-format": (200, {"incident_dt": "3/1/2025 10:00 AM"}),
        "one-county": (200, {"incident_county": "Dogwood"}),
        "bad-flags": (200, {"naloxone_given_flg": "unknown"}),
    }
    counties = ["Alder"] * 5 + ["Birch"] * 3 + ["Cedar", "Dogwood"]
    rows = [
        {"run_id": run_id, "incident_county": rng.choice(counties)} | overrides
        for run_id, (row_count, overrides) in runs.items()
        for _ in range(row_count)
    ]
    empty_run = {
        "run_id": "EMPTY",
        "started_utc": LOAD_TIME,
        "run_status": "SUCCESS",
        "file_name": "empty.csv",
    }
    export = write_export(
        tmp_path,
        ems_raw=(raw_row(i, **row) for i, row in enumerate(rows)),
        run_audit=[empty_run],
    )

    assert collect_sorted(
        feed_drift_alerts(spark, export).where("is_alert"),
        "run_id",
        "signal",
        "main_value",
    ) == [
        ("bad-flags", "ERROR_MIX", "INVALID_NALOXONE_FLG"),
        ("empty", "VOLUME", None),
        ("new-format", "TIME_SPELLING", "9/9/9 9:9 AM"),
        ("one-county", "COUNTY_MIX", "DOGWOOD"),
        ("truncated", "VOLUME", None),
    ]


def test_drift_alert_is_null_with_too_few_runs(spark, tmp_path):
    export = write_export(
        tmp_path, ems_raw=[raw_row(i, run_id=f"run-{i}") for i in range(4)]
    )
    assert set(collect_sorted(feed_drift_alerts(spark, export), "is_alert")) == {
        (None,)
    }


def test_drift_scores_every_run_on_dirty_data(spark, rough_export):
    scores = feed_drift_alerts(spark, rough_export).collect()
    assert {row.run_id for row in scores} >= {
        row["run_id"].lower() for row in read_rows(rough_export, RAW)
    }
    assert len({(row.run_id, row.signal) for row in scores}) == len(scores)
    assert all(math.isfinite(row.score) for row in scores)


def test_symptom_texts_map_to_their_standard_symptom(spark, tmp_path):
    # The misspellings and free text are synthetic.
    expected = {
        "Chest pain": ("Chest pain", "STANDARD"),
        "Pain": ("Pain", "STANDARD"),
        "Headache": ("Headache", "STANDARD"),
        "CHEST  PAIN.": ("Chest pain", "SPELLING"),
        "Hedache": ("Headache", "TYPO"),
        "sharp chest pain for 2 hours": ("Chest pain", "PHRASE"),
        "feels odd; headache": ("Headache", "SPELLING"),
        "left ear ringing for 2 days": ("Ear ringing", "PROPOSED"),
        "right ear ringing since 4 am": ("Ear ringing", "PROPOSED"),
        "ear ringing for 9 hours": ("Ear ringing", "PROPOSED"),
        "upper head ringing for 3 days; ear ringing": ("Ringing", "PROPOSED"),
        "headache, no chest pain": ("Headache", "SPELLING"),
        "denies chest pain but has a headache": ("Headache", "PHRASE"),
        "no chest pain": ("Other", "OTHER"),
        "bad headache; chest pain": ("Headache", "PHRASE"),
        "Rain": ("Other", "OTHER"),
        "???": ("Other", "OTHER"),
    }
    standard_symptoms = ["Chest pain", "Pain", "Headache"]
    texts = [*expected, *standard_symptoms * 30, "Hedache", "Hedache", None, ""]
    export = write_export(
        tmp_path,
        ems_clean=(
            clean_row(index, primary_symptom=text) for index, text in enumerate(texts)
        ),
        dim_symptom=(
            {"symptom_key": key, "primary_symptom": text, "unknown_flag": 0}
            for key, text in enumerate([*standard_symptoms, "Hedache"])
        ),
    )
    mapping = symptom_text_conformance(spark, export).collect()
    assert {
        row.primary_symptom: (row.standard_symptom, row.method) for row in mapping
    } == expected


def test_load_with_stored_mapping_adds_no_dimension_members_for_spelling_variants(
    spark, tmp_path
):
    # The misspellings and free text are synthetic.
    variants = [
        "CHEST PAIN!",
        "chest pian; chest pain",
        "Chest pan",
        "dull chest pain since 4 am",
        "",
    ]
    export = write_export(
        tmp_path,
        ems_raw=(
            raw_row(i, primary_symptom=text) for i, text in enumerate(variants, start=1)
        ),
        ems_clean=(clean_row(i, primary_symptom="Chest pain") for i in range(5)),
        dim_symptom=[
            {"symptom_key": 1, "primary_symptom": "Chest pain", "unknown_flag": 0}
        ],
    )
    warehouse = Warehouse.sandbox(spark, export)
    store_symptom_mapping(warehouse)
    run_load(warehouse, LoadOptions(conform_symptoms=True))
    assert collect_sorted(warehouse.read(DIM_SYMPTOM), "primary_symptom") == [
        ("Chest pain",),
        ("UNKNOWN",),
    ]
    assert collect_sorted(warehouse.read(FACT).groupBy("symptom_key").count()) == [
        (1, 9),
        (2, 1),
    ]


def test_symptom_mapping_reduces_cardinality_and_covers_most_encounters(spark, samples):
    location = samples / "sf0.1"
    mapping = symptom_text_conformance(spark, str(location)).collect()
    texts = {
        row["primary_symptom"]
        for table in (CLEAN, DIM_SYMPTOM)
        for row in read_rows(location, table)
    }

    assert sorted(row.primary_symptom for row in mapping) == sorted(texts - {None, ""})
    assert len({row.standard_symptom for row in mapping}) < len(mapping) / 3
    unmapped_count = sum(row.encounters for row in mapping if row.method == "OTHER")
    assert unmapped_count < 0.05 * sum(row.encounters for row in mapping)


@pytest.mark.parametrize(
    "model", [daily_volume_forecast, feed_drift_alerts, symptom_text_conformance]
)
def test_empty_input_returns_no_rows(spark, tmp_path, model):
    assert model(spark, write_export(tmp_path)).isEmpty()
