"""Clinical reports on patient symptoms and outcomes.

Free text gives the symptom dimension unbounded cardinality, so facts are aggregated by key before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    isnotnull,
    lag,
    lit,
    trunc,
    unix_date,
    when,
    year,
)

from sirenhouse.functions.times import key_date
from sirenhouse.operators.dedupe import keep_first
from sirenhouse.operators.joins import join_lookups
from sirenhouse.operators.ordering import top_rows
from sirenhouse.reports.facts import dated_facts, encounter_counts
from sirenhouse.scratch import materialize, materialize_observed
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import UNKNOWN, with_attributes
from sirenhouse.tables import FACT

# A surge week has at least MIN_SURGE_CASES cases and at least SURGE_FACTOR times the trailing weekly mean.
MIN_SURGE_CASES = 3
SURGE_FACTOR = 2
BASELINE_WEEKS = 8


def disposition_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Cross-tabulate ED and hospital dispositions (a role-playing dimension) by destination type."""
    warehouse = Warehouse.open(spark, location)
    attributes = ["destination_type", "disposition_ed", "disposition_hospital"]
    keys = ["destination_type_key", "disposition_ed_key", "disposition_hospital_key"]
    key_counts = warehouse.read(FACT).groupBy(*keys).agg(*encounter_counts("injury"))
    pair_counts = (
        with_attributes(warehouse, key_counts, attributes, keys)
        .groupBy(*attributes)
        .agg(*_sums("encounters", "injury_yes"))
    )
    # Each window partition has only one row per hospital disposition.
    ed_total = F.sum("encounters").over(
        Window.partitionBy("destination_type", "disposition_ed")
    )
    return pair_counts.withColumn("share_of_ed", col("encounters") / ed_total)


def naloxone_surge_weeks(spark: SparkSession, location: str) -> DataFrame:
    """Compare each county's weekly naloxone cases with a trailing baseline and count consecutive surge weeks."""
    naloxone_facts = dated_facts(Warehouse.open(spark, location)).filter(
        col("naloxone_given_flg") == "Y"
    )
    weekly_counts = (
        keep_first(naloxone_facts, ["record_hash"], "encounter_key")
        .groupBy("county_name", trunc("incident_date", "week").alias("week_start"))
        .agg(count("*").alias("cases"))
        .withColumn("week", floor(unix_date("week_start") / 7))
    )

    # Each partition has one row per week with cases. A range frame over week numbers treats missing weeks as 0.
    county_window = Window.partitionBy("county_name").orderBy("week")
    week = col("week")
    cases = col("cases")
    is_surge = col("is_surge")
    trailing_cases = coalesce(
        F.sum(cases).over(county_window.rangeBetween(-BASELINE_WEEKS, -1)), lit(0)
    )
    streak_start = F.max(when(~col("follows_surge"), week)).over(county_window)
    return (
        weekly_counts.withColumn("baseline", trailing_cases / BASELINE_WEEKS)
        .withColumn(
            "is_surge",
            (cases >= MIN_SURGE_CASES) & (cases >= SURGE_FACTOR * col("baseline")),
        )
        .withColumn(
            "follows_surge",
            lag(when(is_surge, week)).over(county_window).eqNullSafe(week - 1),
        )
        .withColumn(
            "surge_streak",
            when(is_surge, week - streak_start + 1).otherwise(0).cast("int"),
        )
        .drop("week", "follows_surge")
    )


def top_symptoms_per_county(
    spark: SparkSession, location: str, top: int = 10
) -> DataFrame:
    """Return the `top` primary symptoms per county and year, with their county and overall shares."""
    warehouse = Warehouse.open(spark, location)
    keys = ["county_key", "symptom_key"]
    facts = warehouse.read(FACT).withColumn(
        "cal_year", year(key_date("incident_date_key"))
    )
    key_counts = (
        facts.filter(isnotnull("cal_year"))
        .groupBy(*keys, "cal_year")
        .agg(*encounter_counts())
    )
    symptom_counts = materialize(
        with_attributes(
            warehouse, key_counts, ["incident_county", "primary_symptom"], keys
        )
        .filter(_is_known("primary_symptom"))
        .groupBy(
            col("incident_county").alias("county_name"), "cal_year", "primary_symptom"
        )
        .agg(*_sums("encounters"))
    )

    county_year = ["county_name", "cal_year"]
    report = top_rows(
        symptom_counts,
        county_year,
        [desc("encounters"), "primary_symptom"],
        top,
        "symptom_rank",
    )
    subtotal_keys = {
        "in_county": county_year,
        "of_symptom": ["cal_year", "primary_symptom"],
        "in_year": ["cal_year"],
    }
    for name, group_keys in subtotal_keys.items():
        report = report.join(
            symptom_counts.groupBy(*group_keys).agg(F.sum("encounters").alias(name)),
            group_keys,
        )
    return report.select(
        *county_year,
        "symptom_rank",
        "primary_symptom",
        "encounters",
        (col("encounters") / col("in_county")).alias("county_share"),
        (col("of_symptom") / col("in_year")).alias("overall_share"),
    )


def dispatch_impression_mix(spark: SparkSession, location: str) -> DataFrame:
    """Cross-tabulate dispatch complaints and provider impressions. A lift of 1 indicates independence."""
    warehouse = Warehouse.open(spark, location)
    complaint, impression = attributes = [
        "chief_complaint_dispatch",
        "provider_impression_primary",
    ]
    keys = ["complaint_key", "symptom_key"]
    key_counts = warehouse.read(FACT).groupBy(*keys).agg(*encounter_counts("naloxone"))
    known_pairs = with_attributes(warehouse, key_counts, attributes, keys).filter(
        _is_known(complaint) & _is_known(impression)
    )
    pair_counts, totals = materialize_observed(
        known_pairs.groupBy(*attributes).agg(*_sums("encounters", "naloxone_yes")),
        encounters=F.sum("encounters"),
    )

    marginal_totals = [
        (
            pair_counts.groupBy(complaint).agg(
                F.sum("encounters").alias("with_complaint")
            ),
            [complaint],
        ),
        (
            pair_counts.groupBy(impression).agg(
                F.sum("encounters").alias("with_impression")
            ),
            [impression],
        ),
    ]
    complaint_share = col("encounters") / col("with_complaint")
    impression_share = col("with_impression") / totals["encounters"]
    return join_lookups(pair_counts, marginal_totals, spread_by=attributes).select(
        *pair_counts.columns,
        complaint_share.alias("complaint_share"),
        (complaint_share / impression_share).alias("lift"),
    )


def _is_known(attribute: str) -> Column:
    return ~col(attribute).isin("", UNKNOWN)


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
