"""Jobs that publish clean rows to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, zeroifnull

from sirenhouse import feed
from sirenhouse.plans.options import LoadOptions
from sirenhouse.plans.runner import run_load
from sirenhouse.plans.summary import stage_run_summaries, stage_full_summary
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import (
    VALUE_COLUMNS,
    read_dimension_members,
    count_references,
    with_attributes,
)
from sirenhouse.tables import CLEAN, DAILY_SUMMARY, DATE_KEYS, FACT, STAR_TABLES


def gold_load(spark: SparkSession, location: str) -> DataFrame:
    """Publish the unpublished clean records; return the new facts joined to their dimensions."""
    return _publish(spark, location, LoadOptions(gold_only=True))


def gold_load_ignoring_case(spark: SparkSession, location: str) -> DataFrame:
    """Publish like `gold_load`, but match dimension members case-insensitively.

    The new facts show the casing of the member they reference, and no case variants are added to the dimensions.
    """
    return _publish(spark, location, LoadOptions(gold_only=True, ignore_case=True))


def gold_full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the star schema from the clean table; return the dimension members with their fact reference counts."""
    warehouse = Warehouse.sandbox(spark, location, (CLEAN, *STAR_TABLES))
    run_load(warehouse, LoadOptions(gold_only=True, full_refresh=True))
    members = read_dimension_members(warehouse).filter(col("unknown_flag") != 1)
    member_refs = members.join(
        count_references(warehouse.read(FACT)), ["dim_name", "member_key"], "left"
    )
    return member_refs.select(
        "dim_name",
        *VALUE_COLUMNS,
        "member_key",
        zeroifnull("fact_refs").alias("fact_refs"),
    )


def gold_daily_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarise every run, then the latest run again, which adds no duplicates; return the daily summary."""
    warehouse = Warehouse.sandbox(spark, location, [CLEAN])
    clean = warehouse.read(CLEAN)
    warehouse.commit(stage_full_summary(warehouse, clean))
    latest_row = clean.select("run_id", "silver_id").orderBy(desc("silver_id")).limit(1)
    warehouse.commit(stage_run_summaries(warehouse, latest_row))
    return warehouse.read(DAILY_SUMMARY).drop("load_utc")


def denormalize_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Replace the member keys in `facts` with dimension attributes, converting empty attribute values to null."""
    denormalized = with_attributes(warehouse, facts, feed.ATTRIBUTE_FIELDS).replace(
        "", None, list(feed.ATTRIBUTE_FIELDS)
    )
    return denormalized.select(
        "record_hash",
        "encounter_key",
        *DATE_KEYS.values(),
        *feed.ATTRIBUTE_FIELDS,
        *feed.MINUTE_FIELDS,
        *feed.FLAG_FIELDS,
        "run_id",
        "file_name",
        "source_row_number",
    )


def _publish(spark: SparkSession, location: str, options: LoadOptions) -> DataFrame:
    warehouse = Warehouse.sandbox(spark, location, (CLEAN, *STAR_TABLES))
    last_key = warehouse.last_id(FACT)
    run_load(warehouse, options)
    return denormalize_facts(warehouse, warehouse.read_above(FACT, last_key))
