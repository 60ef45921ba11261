"""Reconciliation checks between the warehouse layers, the run audit and the step log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    to_date,
    when,
    zeroifnull,
)

from sirenhouse.functions.records import fingerprint
from sirenhouse.functions.text import count_yes
from sirenhouse.functions.times import key_date
from sirenhouse.operators.frames import any_of, count_by, explode_rows, union_all
from sirenhouse.operators.joins import join_lookup, join_lookups
from sirenhouse.operators.ordering import running_total
from sirenhouse.operators.sizes import ensure_parallelism
from sirenhouse.plans.audit import read_audited_row_counts, read_with_normalized_run_ids
from sirenhouse.plans.bookmark import read_bookmark
from sirenhouse.plans.silver import RAW_ROW_KEY
from sirenhouse.plans.steps import GOLD_STEP, SILVER_STEP
from sirenhouse.plans.summary import DAILY_GROUP_KEYS, aggregate_daily_totals
from sirenhouse.scratch import materialize, materialize_observed
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import read_star
from sirenhouse.tables import CLEAN, FACT, RAW, REJECT, RUN_AUDIT, STEP_LOG

# Possible outcomes of a raw row, in order of precedence.
ROW_OUTCOMES = ("clean", "rejected", "waiting", "duplicate", "lost")

# Maps each layer to its table, and to the step and log column that record the rows added to it.
LOGGED_LAYERS = {
    "CLEAN": (CLEAN, SILVER_STEP, "rows_out"),
    "REJECT": (REJECT, SILVER_STEP, "rows_reject"),
    "FACT": (FACT, GOLD_STEP, "rows_out"),
}


def run_volume_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Count each run's raw rows as clean, rejected, waiting, duplicate or lost, and reconcile with the audit."""
    warehouse = Warehouse.open(spark, location)
    clean = read_with_normalized_run_ids(warehouse, CLEAN)
    rejects = read_with_normalized_run_ids(warehouse, REJECT)
    is_waiting = col("bronze_id") > read_bookmark(warehouse)
    raw = read_with_normalized_run_ids(warehouse, RAW)

    processed = union_all(
        [clean.select(*RAW_ROW_KEY, "silver_id"), rejects.select(*RAW_ROW_KEY)]
    )
    destinations = processed.groupBy(*RAW_ROW_KEY).agg(
        when(count("silver_id") > 0, "clean").otherwise("rejected").alias("place")
    )
    outcome = coalesce("place", when(is_waiting, "waiting"))
    # Most rows are classified by lineage alone and counted here. Only the rest are read in full and hashed.
    outcome_counts, unresolved_metrics = materialize_observed(
        join_lookup(
            raw.select("bronze_id", *RAW_ROW_KEY),
            destinations,
            RAW_ROW_KEY,
            spread_by=["bronze_id"],
        )
        .groupBy(
            "run_id",
            outcome.alias("fate"),
            when(outcome.isNull(), col("bronze_id")).alias("bronze_id"),
        )
        .agg(count("*").alias("rows")),
        first_id=F.min("bronze_id"),
        last_id=F.max("bronze_id"),
        some=count("bronze_id") > 0,
    )
    in_range = raw.filter(
        col("bronze_id").between(
            unresolved_metrics["first_id"], unresolved_metrics["last_id"]
        )
    )
    unresolved = join_lookup(
        in_range,
        outcome_counts.select("bronze_id").dropna(),
        ["bronze_id"],
        ["bronze_id"],
        how="left_semi",
    )
    hash_counts = unresolved.groupBy("run_id", fingerprint().alias("record_hash")).agg(
        count("*").alias("rows")
    )
    clean_hashes = (
        clean.select("record_hash").distinct().withColumn("fate", lit("duplicate"))
    )
    hash_outcomes = (
        [
            join_lookup(
                materialize(hash_counts), clean_hashes, ["record_hash"], ["run_id"]
            )
        ]
        if unresolved_metrics["some"]
        else []
    )
    runs = (
        union_all([outcome_counts.dropna(subset="fate"), *hash_outcomes])
        .fillna({"fate": "lost"})
        .groupBy("run_id")
        .pivot("fate", list(ROW_OUTCOMES))
        .sum("rows")
        .fillna(0)
    )

    rows_raw = sum(map(col, ROW_OUTCOMES))
    return runs.join(read_audited_row_counts(warehouse), "run_id", "left").select(
        "run_id",
        rows_raw.alias("rows_raw"),
        *(col(outcome).alias(f"rows_{outcome}") for outcome in ROW_OUTCOMES),
        col("rows_bronze").alias("rows_audited"),
        ((col("lost") == 0) & col("rows_bronze").eqNullSafe(rows_raw)).alias(
            "balanced"
        ),
    )


def summary_fact_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compare daily totals computed from the clean table with those from the fact table, for published runs."""
    warehouse = Warehouse.open(spark, location)
    clean = warehouse.read(CLEAN)
    facts = read_star(warehouse, "incident_county").withColumn(
        "incident_date", key_date("incident_date_key")
    )

    group_keys = ["run_id", *DAILY_GROUP_KEYS]
    measures = ("total", "injury", "naloxone")
    grouped_facts = facts.filter(isnotnull("incident_date")).groupBy(*group_keys)
    sources = {
        "summary": aggregate_daily_totals(clean, ["run_id"]),
        "fact": grouped_facts.agg(
            count("*"), count_yes("injury_flg"), count_yes("naloxone_given_flg")
        ),
    }
    combined = union_all(
        totals.toDF(*group_keys, *(f"{source}_{name}" for name in measures))
        for source, totals in sources.items()
    )
    count_columns = [f"{source}_{name}" for name in measures for source in sources]
    daily_totals = combined.groupBy(*group_keys).agg(
        *(zeroifnull(F.sum(column)).alias(column) for column in count_columns)
    )

    runs = count_by("run_id", clean=clean, facts=warehouse.read(FACT))
    published_runs = materialize(
        runs.filter(least("clean", "facts") > 0).select("run_id")
    )
    has_mismatch = any_of(
        col(f"summary_{name}") != col(f"fact_{name}") for name in measures
    )
    return join_lookup(
        daily_totals,
        published_runs,
        ["run_id"],
        spread_by=DAILY_GROUP_KEYS,
        how="left_semi",
    ).select(
        "run_id",
        "incident_date",
        col("incident_county").alias("county_name"),
        *count_columns,
        (~has_mismatch).alias("agrees"),
    )


def step_count_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compare the row counts logged by successful steps with the stored row counts, per run and layer."""
    warehouse = Warehouse.open(spark, location)
    dfs = [read_with_normalized_run_ids(warehouse, STEP_LOG)]
    layer_counts = []
    for layer, (table, step_name, logged_column) in LOGGED_LAYERS.items():
        dfs.append(
            read_with_normalized_run_ids(warehouse, table).select(
                "run_id", lit(layer).alias("stored_in")
            )
        )
        succeeded = (col("step_name") == step_name) & (col("step_status") == "SUCCESS")
        logged_rows = F.sum(when(succeeded, zeroifnull(logged_column)))
        layer_counts.append((layer, logged_rows, count_if(col("stored_in") == layer)))

    is_logged = isnotnull("logged_rows")
    is_stored = col("stored_rows") > 0
    verdict = (
        when(~is_logged & ~is_stored, "NOT_RUN")
        .when(~is_logged, "UNLOGGED")
        .when(col("logged_rows") == col("stored_rows"), "MATCH")
        .when(~is_stored, "ABSENT")
        .otherwise("MISMATCH")
    )
    counts = (
        union_all(dfs)
        .groupBy("run_id")
        .agg(explode_rows(["layer", "logged_rows", "stored_rows"], layer_counts))
    )
    return counts.withColumn("verdict", verdict)


def record_lineage(spark: SparkSession, location: str) -> DataFrame:
    """Return each clean row's lineage: its raw row, run start time, fact key and number of later redeliveries."""
    warehouse = Warehouse.open(spark, location)
    raw = read_with_normalized_run_ids(warehouse, RAW)
    facts = warehouse.read(FACT)
    audit = read_with_normalized_run_ids(warehouse, RUN_AUDIT)
    clean = read_with_normalized_run_ids(warehouse, CLEAN).drop("bronze_id")
    lookups = [
        (
            raw.groupBy(*RAW_ROW_KEY).agg(F.min("bronze_id").alias("bronze_id")),
            RAW_ROW_KEY,
        ),
        (
            facts.groupBy("record_hash").agg(
                F.min("encounter_key").alias("encounter_key")
            ),
            ["record_hash"],
        ),
        (
            audit.groupBy("run_id").agg(F.min("started_utc").alias("run_started_utc")),
            ["run_id"],
        ),
        (
            materialize(_find_redeliveries(clean, raw)),
            ["record_hash", "run_id", "load_utc"],
        ),
    ]
    return join_lookups(clean, lookups, spread_by=["silver_id"]).select(
        "silver_id",
        "run_id",
        "file_name",
        "source_row_num",
        "bronze_id",
        "encounter_key",
        "run_started_utc",
        zeroifnull("later_deliveries").alias("later_deliveries"),
    )


def _find_redeliveries(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Count later raw duplicates from other runs, if any, for each clean (record_hash, run_id, load_utc).

    Joining duplicates to each other would be quadratic. Instead, running delivery counts are computed both across
    all runs and within each run, and the latter is subtracted from the former.
    """
    event_keys = ["record_hash", "run_id", "load_utc"]
    deliveries = ensure_parallelism(raw, "bronze_id").withColumn(
        "record_hash", fingerprint()
    )
    events = materialize(
        union_all(
            [
                deliveries.select(*event_keys, "bronze_id"),
                clean.select(*event_keys, "silver_id"),
            ]
        )
    )

    last_raw_load = F.max(when(isnotnull("bronze_id"), col("load_utc")))
    first_clean_load = F.min(when(isnotnull("silver_id"), col("load_utc")))
    resent_hashes = (
        events.groupBy("record_hash")
        .agg((last_raw_load > first_clean_load).alias("is_resent"))
        .filter("is_resent")
    )
    delivery_counts = materialize(
        join_lookup(
            events,
            materialize(resent_hashes),
            ["record_hash"],
            spread_by=["bronze_id", "silver_id"],
            how="left_semi",
        )
        .groupBy(*event_keys)
        .agg(
            count("bronze_id").alias("deliveries"),
            (count("silver_id") > 0).alias("is_clean"),
        )
    )

    scoped = delivery_counts.select(
        "*", explode_rows(["scope", "sign"], [(col("run_id"), -1), (None, 1)])
    )
    cumulative = running_total(
        scoped, ["record_hash", "scope"], "load_utc", to_date("load_utc"), "deliveries"
    )
    later_deliveries = F.sum(col("sign") * (col("total") - col("running")))
    return (
        cumulative.filter("is_clean")
        .groupBy(*event_keys)
        .agg(later_deliveries.alias("later_deliveries"))
    )
