"""Encounter volume reports by location and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    dayofweek,
    expr,
    greatest,
    hour,
    isnotnull,
    lit,
    min_by,
    month,
    quarter,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from sirenhouse.functions.times import day_name, day_start, is_weekend, key_date
from sirenhouse.operators.dedupe import keep_first
from sirenhouse.operators.frames import explode_rows, union_all
from sirenhouse.reports.facts import (
    FLAG_NAMES,
    county_facts,
    dated_facts,
    encounter_counts,
)
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import CLEAN, DATE_KEYS, FACT

# Report column for each date key of the fact table, in DATE_KEYS order.
DATE_ROLES = (
    "incidents",
    "notified",
    "arrived_scene",
    "arrived_patient",
    "left_scene",
    "arrived_destination",
)


def star_report(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate encounters, flags and mean time to scene by quarter, county, complaint, service level and destination."""
    attributes = (
        "chief_complaint_dispatch",
        "provider_type_service_level",
        "destination_type",
    )
    facts_df = county_facts(Warehouse.open(spark, location), *attributes)
    quarter_cols = (
        year("incident_date").alias("cal_year"),
        quarter("incident_date").alias("cal_quarter"),
    )
    return facts_df.groupBy(*quarter_cols, "county_name", *attributes).agg(
        *encounter_counts(*FLAG_NAMES),
        avg("provider_to_scene_mins").alias("avg_scene_mins"),
    )


def date_role_volumes(spark: SparkSession, location: str) -> DataFrame:
    """Count daily encounters for each of the six date roles, plus those that continued past midnight."""
    # Nearly all facts for a day share all six keys, so pre-aggregating leaves few rows to unpivot.
    key_counts_df = (
        Warehouse.open(spark, location).read(FACT).groupBy(*DATE_KEYS.values()).count()
    )
    unpivoted_df = (
        key_counts_df.withColumns(
            {role: key_date(key) for role, key in zip(DATE_ROLES, DATE_KEYS.values())}
        )
        .withColumn("runs_on", greatest(*DATE_ROLES) > col("incidents"))
        .unpivot(["count", "runs_on"], list(DATE_ROLES), "role", "full_date")
        .filter(isnotnull("full_date"))
    )

    def count_facts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return unpivoted_df.groupBy("full_date").agg(
        day_name("full_date").alias("day_name"),
        is_weekend("full_date").alias("is_weekend"),
        *(count_facts_where(col("role") == role).alias(role) for role in DATE_ROLES),
        count_facts_where((col("role") == "incidents") & col("runs_on")).alias(
            "carried_over"
        ),
    )


def flag_rate_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Compute injury, naloxone and medication rates by county and month, with month, year and grand totals.

    The denominator includes only facts flagged Y or N. Rates are recomputed from the counts at every grain.
    """
    month_cols = (
        year("incident_date").alias("cal_year"),
        month("incident_date").alias("cal_month"),
    )
    answered_counts = (
        count_if(col(flag).isin("Y", "N")).alias(f"{name}_answered")
        for name, flag in FLAG_NAMES.items()
    )
    facts_df = dated_facts(Warehouse.open(spark, location))
    county_df = facts_df.groupBy(*month_cols, "county_name").agg(
        *encounter_counts(*FLAG_NAMES), *answered_counts
    )

    measures = [zeroifnull(F.sum("encounters")).alias("encounters")]
    for name in FLAG_NAMES:
        measures.append(zeroifnull(F.sum(f"{name}_yes")).alias(f"{name}_yes"))
        measures.append(
            try_divide(F.sum(f"{name}_yes"), F.sum(f"{name}_answered")).alias(
                f"{name}_rate"
            )
        )

    rollup_cols = ["cal_year", "cal_month", "county_name"]
    subtotals_df = county_df.groupingSets(
        [rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols
    ).agg(*measures)
    grain = (
        when(isnotnull("county_name"), "COUNTY")
        .when(isnotnull("cal_month"), "MONTH")
        .when(isnotnull("cal_year"), "YEAR")
        .otherwise("ALL")
    )
    # A global aggregate returns a grand total row even for empty input. Both branches reuse the same shuffle.
    return union_all([subtotals_df, county_df.agg(*measures)]).select(
        grain.alias("grain"), "*"
    )


def daily_volume_trend(spark: SparkSession, location: str) -> DataFrame:
    """Count daily encounters per county, with rolling totals, year to date and the same weekday a year ago."""
    facts_df = dated_facts(Warehouse.open(spark, location))
    daily_df = facts_df.groupBy("county_name", "incident_date").agg(
        *encounter_counts("injury", "naloxone")
    )

    # Window partitions have one row per day. Range frames account for days that have no facts.
    county_window = Window.partitionBy("county_name").orderBy("day")
    ytd_window = Window.partitionBy("county_name", year("incident_date")).orderBy("day")
    trend_cols = {
        "encounters_7d": F.sum("encounters").over(county_window.rangeBetween(-6, 0)),
        "encounters_28d": F.sum("encounters").over(county_window.rangeBetween(-27, 0)),
        "naloxone_28d": F.sum("naloxone_yes").over(county_window.rangeBetween(-27, 0)),
        "encounters_year_ago": coalesce(
            F.sum("encounters").over(county_window.rangeBetween(-364, -364)), lit(0)
        ),
        "encounters_ytd": F.sum("encounters").over(ytd_window),
    }
    return (
        daily_df.withColumn("day", unix_date("incident_date"))
        .withColumns(trend_cols)
        .drop("day")
    )


def hourly_demand_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count deduplicated calls per county by day of week (1 is Sunday) and hour."""
    deduped_df = keep_first(
        Warehouse.open(spark, location).read(CLEAN), ["record_hash"], "silver_id"
    )
    hour_cols = (
        dayofweek("incident_dttm").alias("day_of_week"),
        hour("incident_dttm").alias("hour_of_day"),
    )
    timestamped_df = deduped_df.filter(isnotnull("incident_dttm"))
    hourly_df = timestamped_df.groupBy("incident_county", *hour_cols).agg(
        *encounter_counts("naloxone")
    )
    # Window partitions have one row per hour of the week.
    county_total = F.sum("encounters").over(Window.partitionBy("incident_county"))
    return hourly_df.withColumn("county_share", col("encounters") / county_total)


def peak_busy_units(spark: SparkSession, location: str) -> DataFrame:
    """Compute the peak number of concurrently busy units per county and day, and when it was first reached.

    A unit is busy from notification until the patient reaches the destination or, if that time is missing,
    until it leaves the scene. A sweep line avoids an interval self-join: each interval emits +1 at its start
    and -1 at its end, and a running sum over the day's events gives the number of busy units.
    """
    deduped_df = keep_first(
        Warehouse.open(spark, location).read(CLEAN), ["record_hash"], "silver_id"
    )
    start = col("unit_notified_by_dispatch_dttm")
    end = coalesce("patient_arrived_destination_dttm", "unit_left_scene_dttm")
    is_valid_interval = (end > start) & (end - start <= expr("INTERVAL 24 HOURS"))

    # Emit another +1 at midnight for intervals that cross it, so each day can be summed independently.
    midnight = when(day_start(end) > start, day_start(end))
    events = explode_rows(
        ["moment", "change", "calls"], [(start, 1, 1), (midnight, 1, 0), (end, -1, 0)]
    )
    deltas_df = (
        deduped_df.filter(isnotnull("incident_county") & is_valid_interval)
        .select("incident_county", events)
        .filter(isnotnull("moment"))
        .groupBy("incident_county", to_date("moment").alias("busy_date"), "moment")
        .agg(F.sum("change").alias("change"), F.sum("calls").alias("calls"))
    )

    # Timestamps have second precision, so a window partition has at most 86,400 rows.
    group_cols = ("incident_county", "busy_date")
    return (
        deltas_df.withColumn(
            "busy",
            F.sum("change").over(Window.partitionBy(*group_cols).orderBy("moment")),
        )
        .filter(col("calls") > 0)
        .groupBy(*group_cols)
        .agg(
            F.sum("calls").alias("calls"),
            F.max("busy").alias("peak_busy"),
            min_by("moment", struct(-col("busy"), "moment")).alias("peak_at"),
        )
    )
