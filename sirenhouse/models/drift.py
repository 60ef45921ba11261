"""Data drift detection for feed deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    percentile_approx,
    regexp_replace,
    sqrt,
    struct,
    when,
)

from sirenhouse.functions.records import error_type
from sirenhouse.functions.text import canonical, null_to_empty
from sirenhouse.operators.frames import explode_rows, union_all
from sirenhouse.operators.joins import join_lookup
from sirenhouse.plans.audit import read_with_normalized_run_ids
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import RAW, RUN_AUDIT

# Formats vary by sender, so for these fields only formats that are rare in other runs count as drift.
FORMAT_SIGNALS = {
    "TIME_SPELLING": "incident_dt",
    "MILESTONE_SPELLING": "unit_arrived_on_scene_dt",
    "MINUTES_SPELLING": "provider_to_scene_mins",
    "FLAG_SPELLING": "injury_flg",
}
# For these fields and the error type, the full value distribution is compared with that of the other runs.
DISTRIBUTION_SIGNALS = {
    "COUNTY_MIX": "incident_county",
    "COMPLAINT_MIX": "chief_complaint_dispatch",
    "DISPOSITION_MIX": "disposition_ed",
    "DESTINATION_MIX": "destination_type",
    "SERVICE_LEVEL_MIX": "provider_type_service_level",
}

# A format is rare if its mean relative frequency in the other runs is below this fraction.
RARE_VALUE_FRACTION = 0.005
# Robust z-score that triggers an alert, given enough runs to estimate the median and standard deviation.
ALERT_THRESHOLD = 4.0
MIN_RUNS = 5
# Standard deviation floors per signal type, so very stable feeds do not alert on negligible changes.
MIN_SHARE_STDDEV = 0.02
MIN_LOG_VOLUME_STDDEV = 0.15
# Interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def feed_drift_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Score each delivery for drift in volume, value formats and value distributions.

    Returns one row per run and `signal`: the `observed` metric, its baseline (`usual`), a robust z-score
    (`score`), `is_alert`, and the top contributing value (`main_value`). The metric is the row count for VOLUME,
    the fraction of rows with rare formats for format signals, and the total variation distance from the other
    runs for distribution signals. The baseline is the median across runs, so it is robust to drifted runs. With
    fewer than five runs there is no reliable baseline, and `is_alert` is null.
    """
    warehouse = Warehouse.open(spark, location)
    return score_deliveries(
        read_with_normalized_run_ids(warehouse, RAW),
        read_with_normalized_run_ids(warehouse, RUN_AUDIT),
    )


def score_deliveries(raw_df: DataFrame, audit: DataFrame) -> DataFrame:
    """Compute `feed_drift_alerts` from the given raw and run audit DataFrames."""
    runs_df = materialize(_get_deliveries(raw_df, audit))
    volumes_df = runs_df.select(
        "run_id",
        lit("VOLUME").alias("signal"),
        log1p("rows").alias("figure"),
        lit(MIN_LOG_VOLUME_STDDEV).alias("noise"),
    )
    signals_df = materialize(
        union_all([volumes_df, _compute_content_signals(raw_df, runs_df)])
    )

    # The baselines have one row per signal, so they are small enough to broadcast.
    quartiles = percentile_approx("figure", [0.25, 0.5, 0.75])
    baselines_df = signals_df.groupBy("signal").agg(
        quartiles[1].alias("median"),
        ((quartiles[2] - quartiles[0]) / NORMAL_IQR).alias("spread"),
        count("*").alias("runs"),
    )
    is_volume = col("signal") == "VOLUME"
    z_score = (col("figure") - col("median")) / greatest("spread", "noise")
    # Volume alerts are two-sided. Content alerts are one-sided, since unusually low drift is harmless.
    is_anomalous = (z_score >= ALERT_THRESHOLD) | (
        is_volume & (z_score <= -ALERT_THRESHOLD)
    )
    joined_df = signals_df.join(broadcast(baselines_df), "signal").join(
        runs_df, "run_id"
    )
    return joined_df.select(
        "run_id",
        "file_name",
        "load_utc",
        "signal",
        when(is_volume, col("rows")).otherwise(col("figure")).alias("observed"),
        when(is_volume, F.round(expm1("median")))
        .otherwise(col("median"))
        .alias("usual"),
        z_score.alias("score"),
        when(col("runs") >= MIN_RUNS, is_anomalous).alias("is_alert"),
        "main_value",
    )


def _get_deliveries(raw_df: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the runs in the raw table, plus audited runs from the same period that have no raw rows."""
    loaded_df = raw_df.groupBy("run_id", "file_name").agg(
        F.min("load_utc").alias("load_utc"), count("*").alias("rows")
    )
    audited_df = audit.select(
        "run_id",
        "file_name",
        col("started_utc").alias("load_utc"),
        lit(0).alias("rows"),
    )
    in_period_df = audited_df.filter(
        col("load_utc") >= raw_df.select(F.min("load_utc")).scalar()
    )
    combined_df = loaded_df.unionByName(in_period_df)
    return combined_df.groupBy("run_id").agg(
        max_by("file_name", struct("rows", "file_name")).alias("file_name"),
        max_by("load_utc", struct("rows", "load_utc")).alias("load_utc"),
        F.sum("rows").alias("rows"),
    )


def _signal_columns() -> dict[str, Column]:
    # Mask digit sequences to get each value's format pattern: 1/17/2025 10:42 becomes 9/9/9 9:9.
    formats = {
        name: regexp_replace(canonical(field), "[0-9]+", "9")
        for name, field in FORMAT_SIGNALS.items()
    }
    values = {name: canonical(field) for name, field in DISTRIBUTION_SIGNALS.items()}
    return formats | values | {"ERROR_MIX": coalesce(error_type(), lit("VALID"))}


def _compute_content_signals(raw_df: DataFrame, runs: DataFrame) -> DataFrame:
    unpivoted = explode_rows(
        ["signal", "value"],
        ((signal, null_to_empty(value)) for signal, value in _signal_columns().items()),
    )
    counts_df = (
        raw_df.select("run_id", unpivoted).groupBy("run_id", "signal", "value").count()
    )
    with_totals_df = join_lookup(
        counts_df,
        runs.select("run_id", "rows"),
        ["run_id"],
        spread_by=["signal", "value"],
    )
    shares_df = materialize(
        with_totals_df.withColumn("share", col("count") / col("rows"))
    )

    # Weight all runs equally so a single large backfill cannot dominate the baseline.
    num_other_runs = max(runs.filter(col("rows") > 0).count() - 1, 1)
    pooled_df = materialize(
        shares_df.groupBy("signal", "value").agg(F.sum("share").alias("pooled"))
    )
    share, zero = col("share"), lit(0)
    expected = greatest(col("pooled") - share, zero) / num_other_runs

    is_distribution = ~col("signal").isin(*FORMAT_SIGNALS)
    excess = (
        when(is_distribution, greatest(share - expected, zero))
        .when(expected < RARE_VALUE_FRACTION, share)
        .otherwise(0)
    )
    # Expected excess from sampling noise in a run of this size: the mean positive part of a binomial error.
    noise = when(
        is_distribution,
        least(0.4 * sqrt(F.abs(expected * (1 - expected)) / col("rows")), expected),
    )
    joined_df = join_lookup(
        shares_df, pooled_df, ["signal", "value"], spread_by=["run_id"]
    )
    return joined_df.groupBy("run_id", "signal").agg(
        F.sum(excess).alias("figure"),
        greatest(
            lit(MIN_SHARE_STDDEV), 0.5 / sqrt(F.max("rows")), F.sum(noise) / 2
        ).alias("noise"),
        max_by("value", when(excess > 0, struct(excess, "value"))).alias("main_value"),
    )
