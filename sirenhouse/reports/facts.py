"""Shared helpers for reports over the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, isnotnull

from sirenhouse.functions.text import count_yes
from sirenhouse.functions.times import key_date
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import read_star

# Maps the short names used in report columns to their flag columns.
FLAG_NAMES = {
    "injury": "injury_flg",
    "naloxone": "naloxone_given_flg",
    "medication": "medication_given_other_flg",
}


def encounter_counts(*flag_names: str) -> list[Column]:
    """Return aggregates that count all rows as `encounters` and rows with each flag set as `<name>_yes`."""
    yes_counts = (
        count_yes(FLAG_NAMES[name]).alias(f"{name}_yes") for name in flag_names
    )
    return [count("*").alias("encounters"), *yes_counts]


def county_facts(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Return all facts with `county_name`, the given `attributes` and `incident_date` (null if invalid)."""
    facts = read_star(warehouse, "incident_county", *attributes).withColumnRenamed(
        "incident_county", "county_name"
    )
    return facts.withColumn("incident_date", key_date("incident_date_key"))


def dated_facts(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Return the `county_facts` rows that have a valid incident date."""
    return county_facts(warehouse, *attributes).filter(isnotnull("incident_date"))
