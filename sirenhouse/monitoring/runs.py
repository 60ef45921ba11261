"""Run status, duration and outcome reports. Joins between logs and data match on and return lowercased run ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from sirenhouse.functions.times import to_microseconds, month_start
from sirenhouse.operators.frames import single_row_df, explode_rows, union_all
from sirenhouse.operators.ordering import exact_quantiles
from sirenhouse.plans.audit import (
    read_audited_row_counts,
    read_with_normalized_run_ids,
    summarize_steps_by_run,
)
from sirenhouse.plans.bookmark import read_bookmarks
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import ROLES, DimensionRole, with_members
from sirenhouse.tables import CLEAN, FACT, RAW, REJECT, RUN_AUDIT, STEP_LOG

# Inclusive upper bound of each arrival lag band, in days. Anything later is OLDER.
LAG_BANDS = {"FUTURE": -1, "PROMPT": 1, "WEEK": 7, "MONTH": 30, "YEAR": 365}


def reject_rate_by_run(spark: SparkSession, location: str) -> DataFrame:
    """Count rejects per run, file and error type, with their share of the rows that the run loaded."""
    warehouse = Warehouse.open(spark, location)
    rejects = read_with_normalized_run_ids(warehouse, REJECT)
    counts = rejects.groupBy("run_id", "file_name", "error_type").agg(
        F.count("*").alias("rejects")
    )
    # A run loads one file, so each window partition has only one row per error type.
    with_run_totals = counts.withColumn(
        "run_rejects", F.sum("rejects").over(Window.partitionBy("run_id"))
    )
    rows_loaded = when(col("rows_bronze") > 0, col("rows_bronze"))
    rates = {
        "reject_rate": col("rejects") / rows_loaded,
        "run_reject_rate": col("run_rejects") / rows_loaded,
    }
    return with_run_totals.join(
        read_audited_row_counts(warehouse), "run_id", "left"
    ).withColumns(rates)


def run_restart_plan(spark: SparkSession, location: str) -> DataFrame:
    """Report each run's status in every layer and the step to run next."""
    warehouse = Warehouse.open(spark, location)
    latest_status = max_by("run_status", struct("started_utc", "run_id")).alias(
        "bronze_status"
    )
    audit = (
        warehouse.read(RUN_AUDIT)
        .groupBy(lower("run_id").alias("run_id"))
        .agg(latest_status)
    )
    runs = audit.join(summarize_steps_by_run(warehouse), "run_id", "full").select(
        "run_id",
        "bronze_status",
        col("silver.step_status").alias("silver_status"),
        col("gold.step_status").alias("gold_status"),
        "attempts",
        "failed_attempts",
    )
    next_action = (
        when(isnull("bronze_status"), "CHECK_AUDIT")
        .when(col("bronze_status") != "SUCCESS", "RELOAD_FILE")
        .when(~col("silver_status").eqNullSafe("SUCCESS"), "RUN_SILVER")
        .when(~col("gold_status").eqNullSafe("SUCCESS"), "RUN_GOLD")
        .otherwise("NONE")
    )
    return runs.fillna(0).withColumn("next_action", next_action)


def step_duration_report(spark: SparkSession, location: str) -> DataFrame:
    """Report monthly attempts, failures and exact duration percentiles for the raw, silver and gold steps."""
    warehouse = Warehouse.open(spark, location)
    raw_loads = warehouse.read(RUN_AUDIT).withColumnsRenamed(
        {"run_status": "step_status", "rows_bronze": "rows_out"}
    )
    attempts = union_all(
        [
            warehouse.read(STEP_LOG),
            raw_loads.withColumn("step_name", lit("BRONZE_LOAD")),
        ]
    )

    succeeded = col("step_status") == "SUCCESS"
    duration = to_microseconds("ended_utc") - to_microseconds("started_utc")
    counts = {
        "attempts": F.count("*"),
        "failed": count_if(col("step_status") == "FAILED"),
        "unfinished": count_if(isnull("ended_utc")),
        "rows_out": zeroifnull(F.sum(when(succeeded, col("rows_out")))),
    }
    group_keys = ["month_start", "step_name"]
    histogram = (
        attempts.withColumn("month_start", month_start("started_utc"))
        .withColumn("micros", when(succeeded & (duration >= 0), duration))
        .groupBy(*group_keys, "micros")
        .agg(
            F.count("micros").alias("weight"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    percentiles = {"median_secs": 50, "p95_secs": 95, "max_secs": 100}
    report = exact_quantiles(
        histogram,
        group_keys,
        "micros",
        percentiles,
        *(F.sum(name).alias(name) for name in counts),
    )
    return report.select(
        *group_keys,
        *counts,
        *((col(name) / 1_000_000).alias(name) for name in percentiles),
    )


def bookmark_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Report the backlog of each reader of the raw table: pending rows and runs, and their oldest load time."""
    warehouse = Warehouse.open(spark, location)
    bookmarks = read_bookmarks(warehouse)
    positions = sorted(set(bookmarks.values()))

    # Count rows once per interval between bookmarks, then add each interval to every bookmark below it.
    bookmarks_below = sum(
        (col("bronze_id") > position).cast("int") for position in positions
    )
    unread = warehouse.read_above(RAW, positions[0])
    intervals = unread.groupBy(bookmarks_below.alias("below"), "run_id").agg(
        F.count("*").alias("rows"),
        F.min("bronze_id").alias("bronze_id"),
        F.min("load_utc").alias("load_utc"),
    )
    lagging_bookmark = explode(
        F.slice(lit(positions).cast("array<long>"), 1, col("below"))
    )
    backlog = (
        intervals.withColumn("last_bronze_id", lagging_bookmark)
        .groupBy("last_bronze_id")
        .agg(
            F.sum("rows").alias("rows_waiting"),
            count_distinct("run_id").alias("runs_waiting"),
            F.min("bronze_id").alias("next_bronze_id"),
            F.min("load_utc").alias("oldest_load_utc"),
        )
    )
    readers = union_all(
        single_row_df(spark, job_name=job, last_bronze_id=lit(position).cast("long"))
        for job, position in bookmarks.items()
    )
    return (
        readers.join(backlog, "last_bronze_id", "left")
        .select("job_name", *backlog.columns)
        .fillna(0, ["rows_waiting", "runs_waiting"])
        .withColumn(
            "high_mark",
            warehouse.read(RAW).select(zeroifnull(F.max("bronze_id"))).scalar(),
        )
    )


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    """Report encounter arrival lag and the number of daily summary rows affected, per load month."""
    timestamped = (
        Warehouse.open(spark, location).read(CLEAN).filter(isnotnull("incident_dttm"))
    )
    incident_date = to_date("incident_dttm")
    lag_days = datediff(to_date("load_utc"), incident_date)
    lag_band = coalesce(
        *(when(lag_days <= days, band) for band, days in LAG_BANDS.items()),
        lit("OLDER"),
    )
    bands = timestamped.groupBy(
        month_start("load_utc").alias("load_month"), lag_band.alias("lag_band")
    ).agg(
        F.count("*").alias("encounters"),
        count_distinct(struct(incident_date, "incident_county")).alias("summary_cells"),
        F.max(lag_days).alias("max_lag_days"),
    )
    month_share = (
        col("encounters") / F.sum("encounters").over(Window.partitionBy("load_month"))
    ).alias("month_share")
    return bands.select(
        "load_month",
        "lag_band",
        "encounters",
        month_share,
        "summary_cells",
        "max_lag_days",
    )


def unknown_member_rates(spark: SparkSession, location: str) -> DataFrame:
    """Report how often facts reference the UNKNOWN member or have an orphaned key, per run and dimension role."""
    warehouse = Warehouse.open(spark, location)

    def build_role_counts(role: DimensionRole) -> tuple:
        member = col(role.member)
        return (
            role.name,
            F.count("*"),
            count_if(member["unknown_flag"] == 1),
            count_if(member.isNull()),
        )

    per_role = explode_rows(
        ["role_name", "facts", "on_unknown", "without_member"],
        map(build_role_counts, ROLES),
    )
    counts = materialize(
        with_members(warehouse, warehouse.read(FACT)).groupBy("run_id").agg(per_role)
    )
    # One row per role, so it is safe to broadcast.
    overall = counts.groupBy("role_name").agg(
        (F.sum("on_unknown") / F.sum("facts")).alias("overall_share")
    )
    return counts.join(broadcast(overall), "role_name").select(
        *counts.columns,
        (col("on_unknown") / col("facts")).alias("unknown_share"),
        "overall_share",
    )
