"""Forecast daily encounters as a per-county level multiplied by seasonality shared across all counties."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    lit,
    posexplode,
    sqrt,
    when,
    zeroifnull,
)

from sirenhouse.functions.times import date_key
from sirenhouse.reports.facts import dated_facts
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import Warehouse

HISTORY_DAYS = 365
RECENT_DAYS = 28

# Prior relative standard deviations of weekly and yearly seasonal effects, and of level drift from the yearly
# mean. They control how strongly estimates from sparse data are shrunk toward no effect.
SEASONALITY_STDDEV = 0.1
DRIFT_STDDEV = 0.05
YEARLY_HARMONICS = 2

# Detect a level shift when a county's recent volume is this many standard deviations from its yearly level.
LEVEL_SHIFT_Z_SCORE = 3.0
# A day with this residual z-score gets half weight, so outliers such as disasters do not distort the seasonality.
HALF_WEIGHT_Z_SCORE = 4.0


def daily_volume_forecast(
    spark: SparkSession, location: str, start: date = date(2023, 11, 1), days: int = 28
) -> DataFrame:
    """Forecast each county's daily encounters for `days` days from `start`, training on the preceding year.

    All fact rows are counted. A county with a level shift in its last four weeks, e.g. one that just joined the feed,
    is forecast at its mean over those weeks. Actual counts are included for comparison and do not affect the forecast.
    """
    history_start = lit(start - timedelta(HISTORY_DAYS))
    forecast_end = lit(start + timedelta(days - 1))
    counts_df = materialize(
        dated_facts(Warehouse.open(spark, location))
        .filter(
            col("incident_date_key").between(
                date_key(history_start), date_key(forecast_end)
            )
        )
        .groupBy("county_name", datediff("incident_date", history_start).alias("day"))
        .agg(count("*").alias("actual"))
    )
    history_df = counts_df.filter(col("day") < HISTORY_DAYS)
    recent_count = when(
        col("day") >= HISTORY_DAYS - RECENT_DAYS, col("actual")
    ).otherwise(0)
    counties_df = history_df.groupBy("county_name").agg(
        F.sum("actual").alias("year"), F.sum(recent_count).alias("recent")
    )

    # Collect one total per historical day, excluding counties with a level shift too large to be seasonal.
    stable_df = counties_df.filter(
        ~_deviates_from_expected(
            col("year") * RECENT_DAYS / HISTORY_DAYS, SEASONALITY_STDDEV
        )
    )
    daily_totals = np.zeros(HISTORY_DAYS)
    for day, total in (
        history_df.join(stable_df, "county_name", "left_semi")
        .groupBy("day")
        .sum("actual")
        .collect()
    ):
        daily_totals[day] = total
    seasonality = fit_seasonality(daily_totals, days)

    future_factors = posexplode(lit(seasonality[HISTORY_DAYS:].tolist())).alias(
        "days_ahead", "factor"
    )
    forecast_df = counties_df.select("*", future_factors)
    return (
        forecast_df.withColumn("day", col("days_ahead") + HISTORY_DAYS)
        .join(counts_df, ["county_name", "day"], "left")
        .select(
            "county_name",
            date_add(history_start, "day").alias("forecast_date"),
            _expected_encounters(daily_totals, seasonality[:HISTORY_DAYS]).alias(
                "forecast"
            ),
            zeroifnull("actual").alias("actual"),
        )
    )


def _deviates_from_expected(expected: Column, rel_stddev: float) -> Column:
    """Check whether `recent` differs significantly from `expected`, allowing for Poisson noise and `rel_stddev`."""
    return F.abs(col("recent") - expected) > LEVEL_SHIFT_Z_SCORE * sqrt(
        1 + expected + (rel_stddev * expected) ** 2
    )


def _expected_encounters(daily_totals: np.ndarray, seasonality: np.ndarray) -> Column:
    """Estimate a county's daily encounters from its `year` and `recent` counts and the day's seasonal `factor`.

    The yearly level is adjusted for recent drift, first across all counties and then per county. Both adjustments
    are shrunk toward no change when encounter counts are low.
    """
    year_exposure = float(seasonality.sum())
    recent_exposure = float(seasonality[-RECENT_DAYS:].sum())
    pseudocount = 1 / DRIFT_STDDEV**2
    global_drift = float(
        (daily_totals[-RECENT_DAYS:].sum() + pseudocount)
        / (daily_totals.mean() * recent_exposure + pseudocount)
    )

    baseline = col("year") * (global_drift / year_exposure)
    recent = col("recent")
    level = (
        baseline * (recent + pseudocount) / (baseline * recent_exposure + pseudocount)
    )
    return when(
        _deviates_from_expected(baseline * recent_exposure, DRIFT_STDDEV),
        recent / RECENT_DAYS,
    ).otherwise(level * col("factor"))


def fit_seasonality(daily_totals: np.ndarray, horizon: int) -> np.ndarray:
    """Return the combined weekly and yearly seasonal factor for each day of `daily_totals` and the next `horizon` days.

    Fits a Poisson regression to the daily totals with a ridge penalty and a robust (Cauchy) loss.
    """
    day = np.arange(len(daily_totals) + horizon)
    if not daily_totals.any():
        return np.ones(len(day))
    angles = 2 * np.pi * np.outer(day, np.arange(1, YEARLY_HARMONICS + 1)) / 365.25
    design = np.column_stack(
        [np.ones(len(day)), np.eye(7)[day % 7], np.sin(angles), np.cos(angles)]
    )

    train_design = design[: len(daily_totals)]
    penalty = np.diag([0.0] + [1 / SEASONALITY_STDDEV**2] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        expected = daily_totals.mean() * np.exp(train_design @ coefficients)
        residuals = (daily_totals - expected) / np.sqrt(1 + expected)
        # The median absolute deviation of a normal distribution is 0.6745 standard deviations.
        scale = max(1.0, np.median(np.abs(residuals)) / 0.6745)
        weights = 1 / (1 + (residuals / scale / HALF_WEIGHT_Z_SCORE) ** 2)
        gradient = (
            train_design.T @ (weights * (daily_totals - expected))
            - penalty @ coefficients
        )
        step = np.linalg.solve(
            (train_design.T * weights * expected) @ train_design + penalty, gradient
        )
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return np.exp(design @ coefficients)
