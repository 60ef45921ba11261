"""Response time reports.

Exact percentiles are computed from histograms: rows are pre-aggregated by value before any shuffle, so no single
task has to hold all rows of a large county.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    last,
    when,
)

from sirenhouse import feed
from sirenhouse.functions.times import is_weekend, month_start, to_whole_seconds
from sirenhouse.operators.frames import explode_rows
from sirenhouse.operators.joins import join_lookup
from sirenhouse.operators.ordering import exact_quantiles
from sirenhouse.plans.history import SERVICE_LEVEL_COLUMN, monthly_service_levels
from sirenhouse.reports.facts import dated_facts
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import PROVIDER
from sirenhouse.tables import AGENCY_KEY, CLEAN

MEASURES = {
    "SCENE": "provider_to_scene_mins",
    "DESTINATION": "provider_to_destination_mins",
}
# Maps each interval of an encounter to its start and end timestamp columns.
RESPONSE_INTERVALS = dict(
    zip(
        ("DISPATCH", "TRAVEL", "ACCESS", "ON_SCENE", "TRANSPORT"),
        pairwise(feed.TIMESTAMP_COLUMNS),
    )
)


def response_times_by_county(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact statistics for minutes to scene and to destination, per county and month."""
    minutes_df = dated_facts(Warehouse.open(spark, location)).select(
        "county_name",
        month_start("incident_date").alias("month_start"),
        explode_rows(
            ["measure_name", "mins"],
            ((name, col(column)) for name, column in MEASURES.items()),
        ),
    )
    group_cols = ["county_name", "month_start", "measure_name"]
    histogram = (
        minutes_df.filter(isnotnull("mins"))
        .groupBy(*group_cols, "mins")
        .agg(count("*").alias("weight"))
    )

    percentiles = {"min_mins": 0, "median_mins": 50, "p90_mins": 90, "max_mins": 100}
    sample_count = F.sum("weight")
    mean = F.sum(col("mins").cast("double") * col("weight")) / sample_count
    report_df = exact_quantiles(
        histogram,
        group_cols,
        "mins",
        percentiles,
        sample_count.alias("measured"),
        mean.alias("avg_mins"),
    )
    return report_df.select(*group_cols, "measured", *percentiles, "avg_mins")


def response_times_by_provider(spark: SparkSession, location: str) -> DataFrame:
    """Compute minutes to scene per provider type, and the share of responses slower than the county median.

    Comparing within each county avoids penalizing rural providers for longer travel distances.
    """
    group_cols = [*PROVIDER.value_columns, "is_weekend"]
    counts_df = materialize(
        dated_facts(Warehouse.open(spark, location), *PROVIDER.value_columns)
        .withColumns(
            {
                "is_weekend": is_weekend("incident_date"),
                "mins": col("provider_to_scene_mins"),
            }
        )
        .filter(isnotnull("mins"))
        .groupBy("county_name", *group_cols, "mins")
        .agg(count("*").alias("facts"))
    )
    county_histogram = counts_df.groupBy("county_name", "mins").agg(
        F.sum("facts").alias("weight")
    )
    medians_df = materialize(
        exact_quantiles(
            county_histogram, ["county_name"], "mins", {"county_median": 50}
        )
    )

    slow_count = when(col("mins") > col("county_median"), col("facts")).otherwise(0)
    provider_histogram = (
        join_lookup(
            counts_df, medians_df, ["county_name"], spread_by=[*group_cols, "mins"]
        )
        .groupBy(*group_cols, "mins")
        .agg(F.sum("facts").alias("weight"), F.sum(slow_count).alias("slow"))
    )
    percentiles = {"median_mins": 50, "p90_mins": 90}
    totals = (F.sum("weight").alias("measured"), F.sum("slow").alias("slow"))
    report_df = exact_quantiles(
        provider_histogram, group_cols, "mins", percentiles, *totals
    )
    return report_df.select(
        *group_cols,
        "measured",
        *percentiles,
        "slow",
        (col("slow") / col("measured")).alias("slow_share"),
    )


def milestone_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Compute the median and p90 of each encounter interval per county, counting negative durations separately."""
    clean_df = Warehouse.open(spark, location).read(CLEAN)
    seconds_df = clean_df.withColumns(
        {column: to_whole_seconds(column) for column in feed.TIMESTAMP_COLUMNS}
    )
    durations = (
        (interval, col(end) - col(start))
        for interval, (start, end) in RESPONSE_INTERVALS.items()
    )

    group_cols = ["incident_county", "leg"]
    histogram = materialize(
        seconds_df.select("incident_county", explode_rows(["leg", "length"], durations))
        .filter(isnotnull("length"))
        .withColumn("secs", when(col("length") >= 0, col("length")))
        .groupBy(*group_cols, "secs")
        .agg(count("secs").alias("weight"), count_if(isnull("secs")).alias("negative"))
    )
    percentiles = {"median_secs": 50, "p90_secs": 90}
    totals = (
        F.sum("weight").alias("measured"),
        F.sum("negative").alias("negative_legs"),
    )
    report_df = exact_quantiles(histogram, group_cols, "secs", percentiles, *totals)
    return report_df.select(*group_cols, "measured", "negative_legs", *percentiles)


def provider_level_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return the agency's point-in-time and current service levels for each clean row.

    Levels change at monthly grain, so forward-filling them per agency turns the as-of lookup into an
    equi-join. Earlier months are backfilled with the first known level.
    """
    clean_df = Warehouse.open(spark, location).read(CLEAN)
    # Window partitions have one row per month, regardless of the agency's encounter count.
    running_window = Window.partitionBy(*AGENCY_KEY).orderBy("month")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_level = first(SERVICE_LEVEL_COLUMN, ignorenulls=True)
    last_level = last(SERVICE_LEVEL_COLUMN, ignorenulls=True)
    levels_df = monthly_service_levels(clean_df).select(
        *AGENCY_KEY,
        "month",
        coalesce(last_level.over(running_window), first_level.over(full_window)).alias(
            "level_in_force"
        ),
        last_level.over(full_window).alias("level_current"),
    )
    encounters_df = clean_df.withColumn("month", month_start("incident_dttm"))
    return join_lookup(
        encounters_df,
        materialize(levels_df),
        [*AGENCY_KEY, "month"],
        spread_by=["silver_id"],
    ).select(
        "silver_id",
        col(SERVICE_LEVEL_COLUMN).alias("level_reported"),
        "level_in_force",
        "level_current",
    )
