"""Approximate aggregates using mergeable sketches: one scan, fixed memory per group and minimal shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
    year,
)

from sirenhouse.functions.records import content
from sirenhouse.functions.text import canonical, is_blank
from sirenhouse.functions.times import month_start
from sirenhouse.reports.facts import dated_facts
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import RAW

QUANTILES = {"p50_mins": 0.5, "p90_mins": 0.9, "p99_mins": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog buckets give a standard error below 1%.
DISTINCT_BUCKET_BITS = 14
# With this many counters, the error in a frequent value's count is below 0.05% of all rows.
MAX_TRACKED_VALUES = 6000
# Minimum share to report. Given the error above, values at 0.5% are included and values at 0.4% are excluded.
FREQUENT_SHARE = 0.0045
# Per-partition sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def approx_response_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate p50, p90 and p99 minutes to scene per county and year, for dashboards."""
    facts = dated_facts(Warehouse.open(spark, location)).filter(
        isnotnull("provider_to_scene_mins")
    )
    percentiles = percentile_approx(
        "provider_to_scene_mins", list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return facts.groupBy("county_name", year("incident_date").alias("cal_year")).agg(
        count("*").alias("measured"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_distinct_records(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct raw records, per load month and cumulatively.

    Record content is hashed directly for the sketch, which avoids computing fingerprints.
    """
    raw = (
        Warehouse.open(spark, location)
        .read(RAW)
        .withColumn("record", xxhash64(content()))
    )
    monthly_sketches = raw.groupBy(month_start("load_utc").alias("load_month")).agg(
        count("*").alias("raw_rows"),
        hll_sketch_agg("record", DISTINCT_BUCKET_BITS).alias("sketch"),
    )
    # The unpartitioned window processes only one sketch per month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("load_month"))
    return monthly_sketches.select(
        "load_month",
        "raw_rows",
        hll_sketch_estimate("sketch").alias("distinct_in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def approx_frequent_symptoms(spark: SparkSession, location: str) -> DataFrame:
    """Find raw symptoms that occur in roughly 0.5% of rows or more, as candidates for a standard list.

    Each input partition emits one frequent-items sketch, so the long tail of free text is never shuffled.
    """
    non_blank = (
        Warehouse.open(spark, location).read(RAW).filter(~is_blank("primary_symptom"))
    )
    max_tracked = lit(MAX_TRACKED_VALUES)
    sketches = non_blank.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        call_function(
            "approx_top_k_accumulate", canonical("primary_symptom"), max_tracked
        ).alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant so an empty table yields no rows; Spark cannot combine sketches over empty input.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(int(2 / FREQUENT_SHARE))
    )
    candidates = merged.select(inline(top_k).alias("symptom", "est_rows"), "total_rows")
    return candidates.filter(col("est_rows") >= FREQUENT_SHARE * col("total_rows"))
