"""Detect exact duplicates, spelling variants and revisions. A record may be delivered any number of times.

Most records are delivered once, so only groups with multiple rows are joined back to the input, usually as a
broadcast join. Unique records derive their values from the row itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    upper,
)

from sirenhouse import feed
from sirenhouse.functions.records import fingerprint
from sirenhouse.operators.components import connected_components
from sirenhouse.operators.dedupe import keep_first
from sirenhouse.operators.frames import count_by, union_all
from sirenhouse.operators.joins import join_lookup
from sirenhouse.operators.ordering import integer_block
from sirenhouse.operators.parallel import run_concurrently
from sirenhouse.operators.sizes import ensure_parallelism, with_join_hint
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import CLEAN, RAW

# Rows that match on all columns of either set describe the same encounter.
CALL_COLUMNS = ("incident_county", "incident_dttm", "unit_notified_by_dispatch_dttm")
SCENE_COLUMNS = (
    "unit_arrived_on_scene_dttm",
    "unit_arrived_to_patient_dttm",
    "unit_left_scene_dttm",
)


def record_fingerprint(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw row's fingerprint, with the first row ID and the row count for that fingerprint."""
    raw = ensure_parallelism(Warehouse.open(spark, location).read(RAW), "bronze_id")
    hashed = materialize(raw.select("bronze_id", fingerprint().alias("record_hash")))
    hash_stats = hashed.groupBy("record_hash").agg(
        F.min("bronze_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = materialize(hash_stats.filter(col("copies") > 1))
    return join_lookup(
        hashed, duplicates, ["record_hash"], spread_by=["bronze_id"]
    ).select(
        "bronze_id",
        "record_hash",
        coalesce("first_id", "bronze_id").alias("first_bronze_id"),
        coalesce("copies", lit(1)).alias("copies"),
    )


def run_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Measure how much each run duplicates from each earlier run, to detect redelivered files."""
    raw = ensure_parallelism(Warehouse.open(spark, location).read(RAW), "bronze_id")
    hashed = materialize(
        raw.select("bronze_id", "run_id", fingerprint().alias("record_hash"))
    )
    hash_stats = hashed.groupBy("record_hash").agg(
        min_by("run_id", "bronze_id").alias("origin_run_id"), count("*").alias("copies")
    )
    duplicates = materialize(hash_stats.filter(col("copies") > 1))
    run_pairs = materialize(
        join_lookup(
            hashed, duplicates, ["record_hash"], spread_by=["bronze_id"], how="inner"
        )
        .filter(col("run_id") != col("origin_run_id"))
        .groupBy("run_id", "origin_run_id")
        .agg(
            count("*").alias("shared_rows"),
            count_distinct("record_hash").alias("shared_records"),
        )
    )

    overlap_totals = run_pairs.groupBy("run_id").agg(
        F.sum("shared_rows").alias("repeated_rows")
    )
    run_totals = overlap_totals.join(count_by("run_id", run_rows=hashed), "run_id")
    return join_lookup(
        run_pairs, materialize(run_totals), ["run_id"], spread_by=["origin_run_id"]
    ).select(
        *run_pairs.columns,
        "run_rows",
        (col("shared_rows") / col("run_rows")).alias("shared_share"),
        (col("repeated_rows") == col("run_rows")).alias("nothing_new"),
    )


def respelled_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Find clean rows with equal typed values but different fingerprints, such as Y redelivered as YES."""
    clean = Warehouse.open(spark, location).read(CLEAN)
    # Group by a digest of the values to avoid shuffling long strings.
    values_json = to_json(
        array(*(upper(col(column).cast("string")) for column in feed.TYPED_COLUMNS))
    )
    hashed = materialize(
        clean.select(
            "silver_id", "record_hash", unhex(sha2(values_json, 256)).alias("digest")
        )
    )
    digest_stats = hashed.groupBy("digest").agg(
        F.min("silver_id").alias("first_silver_id"),
        count("*").alias("group_rows"),
        count_distinct("record_hash").alias("group_hashes"),
    )
    variant_groups = materialize(digest_stats.filter(col("group_hashes") > 1))
    return (
        join_lookup(
            hashed, variant_groups, ["digest"], spread_by=["silver_id"], how="inner"
        )
        .select("silver_id", "first_silver_id", "group_rows", "group_hashes")
        .withColumn("is_surplus", col("silver_id") != col("first_silver_id"))
    )


def encounter_revision_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the numbered versions of each encounter, with validity intervals and changed-field counts.

    A corrected row gets a new fingerprint and the original is retained, so reports need this to avoid double
    counting. Versions are matched on county, incident time and notification time; a row missing any of these
    is treated as a separate encounter.
    """
    clean = Warehouse.open(spark, location).read(CLEAN)
    deduplicated = keep_first(clean, ["record_hash"], "silver_id")
    records = materialize(deduplicated.select("silver_id", "load_utc", *CALL_COLUMNS))
    revised_keys = materialize(
        records.dropna().groupBy(*CALL_COLUMNS).count().filter(col("count") > 1)
    )
    versions = materialize(
        _number_versions(
            join_lookup(
                records, revised_keys, CALL_COLUMNS, ["silver_id"], how="left_semi"
            )
        )
    )
    versions_with_changes = materialize(
        versions.join(_count_changes(clean, versions), "silver_id", "left")
    )
    return records.join(
        with_join_hint(versions_with_changes), "silver_id", "left"
    ).select(
        "silver_id",
        coalesce("encounter_id", "silver_id").alias("encounter_id"),
        coalesce("version_no", lit(1)).alias("version_no"),
        col("load_utc").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_latest"),
        "changed_fields",
    )


def _count_changes(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute `changed_fields` between consecutive versions. Each clean row is fetched at most twice."""
    corrections = versions.filter(isnotnull("previous_id"))
    pair_ids = corrections.select(
        "silver_id", explode(array("previous_id", "silver_id"))
    ).toDF("later", "silver_id")
    values = struct(*feed.TYPED_COLUMNS)
    version_pairs = (
        clean.join(with_join_hint(pair_ids), "silver_id")
        .groupBy("later")
        .agg(
            min_by(values, "silver_id").alias("before"),
            max_by(values, "silver_id").alias("after"),
        )
    )
    change_count = sum(
        (~equal_null(f"before.{name}", f"after.{name}")).cast("int")
        for name in feed.TYPED_COLUMNS
    )
    return version_pairs.select(
        col("later").alias("silver_id"), change_count.alias("changed_fields")
    )


def _number_versions(records: DataFrame) -> DataFrame:
    """Number each encounter's versions using two window stages: within ID blocks, then across blocks."""
    block_key = struct(
        struct(*CALL_COLUMNS).alias("encounter"),
        integer_block("silver_id").alias("number"),
    )
    with_blocks = records.withColumn("block", block_key)
    block_window = Window.partitionBy("block").orderBy("silver_id")
    ranked_in_block = with_blocks.withColumns(
        {
            "position": row_number().over(block_window),
            "previous_id": lag("silver_id").over(block_window),
            "next_utc": lead("load_utc").over(block_window),
        }
    )
    encounter_window = Window.partitionBy("block.encounter").orderBy("block.number")
    block_stats = with_blocks.groupBy("block").agg(
        F.min(F.min("silver_id")).over(encounter_window).alias("encounter_id"),
        (F.sum(count("*")).over(encounter_window) - count("*")).alias(
            "versions_before"
        ),
        lag(F.max("silver_id")).over(encounter_window).alias("id_before_block"),
        lead(min_by("load_utc", "silver_id"))
        .over(encounter_window)
        .alias("utc_after_block"),
    )
    return ranked_in_block.join(block_stats.hint("merge"), "block").select(
        "silver_id",
        "encounter_id",
        (col("versions_before") + col("position")).cast("int").alias("version_no"),
        coalesce("next_utc", "utc_after_block").alias("valid_to"),
        coalesce("previous_id", "id_before_block").alias("previous_id"),
    )


def encounter_version_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster revisions into encounters, even when the county or incident time was corrected.

    Rows are linked by matching call values, scene times or fingerprints. Each row gets an edge only to the
    first matching row, which yields the same connected components as linking every pair.
    """
    clean = Warehouse.open(spark, location).read(CLEAN)

    def build_edges(*columns: str) -> DataFrame:
        nodes = clean.select(col("silver_id").alias("node"), *columns).dropna()
        groups = nodes.groupBy(*columns).agg(
            F.min("node").alias("other"), count("*").alias("rows")
        )
        matched = join_lookup(
            nodes,
            materialize(groups.filter(col("rows") > 1)),
            columns,
            spread_by=["node"],
            how="inner",
        )
        return matched.filter(col("node") != col("other")).select("node", "other")

    edges = run_concurrently(
        spark,
        lambda: build_edges(*CALL_COLUMNS),
        lambda: build_edges(*SCENE_COLUMNS),
        lambda: build_edges("record_hash"),
    )
    components = connected_components(union_all(edges)).withColumnRenamed(
        "node", "silver_id"
    )
    cluster_stats = components.groupBy("component").agg(
        F.min("silver_id").alias("first_id"),
        F.max("silver_id").alias("last_id"),
        count("*").alias("rows"),
    )
    clustered = join_lookup(
        components, cluster_stats, ["component"], spread_by=["silver_id"]
    )
    return clean.join(clustered, "silver_id", "left").select(
        "silver_id",
        coalesce("first_id", "silver_id").alias("cluster_id"),
        coalesce("rows", lit(1)).alias("cluster_rows"),
        (coalesce("last_id", "silver_id") == col("silver_id")).alias("is_latest"),
    )
