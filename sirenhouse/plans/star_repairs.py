"""Star schema repairs. Each updates dimensions and facts in one commit to preserve referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, min_by, struct, when

from sirenhouse import feed
from sirenhouse.functions.text import empty_to_null
from sirenhouse.operators.dedupe import keep_first
from sirenhouse.operators.frames import any_of, explode_rows
from sirenhouse.operators.joins import join_lookup, join_lookups
from sirenhouse.operators.parallel import run_concurrently
from sirenhouse.plans.dimensions import member_keys, stage_members
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.star import (
    DIMENSIONS,
    ROLES,
    UNKNOWN,
    VALUE_COLUMNS,
    Dimension,
    DimensionRole,
    read_dimension_members,
    natural_key,
    with_members,
)
from sirenhouse.tables import CLEAN, DIM_LOOKUP, FACT, DIMENSION_TABLES, Table


def merge_case_variants(warehouse: Warehouse) -> DataFrame:
    """Merge dimension members that differ only in case or trailing spaces, and remap the fact foreign keys.

    The result matches what a case-insensitive database would build; use `ignore_case` in later loads to
    keep it that way. An UNKNOWN member survives if there is one, otherwise the lowest key. Returns
    (dim_name, member_key, surviving_key) for all original members.
    """
    validity_columns = ("is_current", "effective_start", "effective_end")
    variant_key = struct(
        "dim_name", natural_key(VALUE_COLUMNS, ignore_case=True), *validity_columns
    )
    members = read_dimension_members(warehouse).withColumn("variant_of", variant_key)
    survivor_order = struct(col("unknown_flag") != 1, "member_key")
    survivors = members.groupBy("variant_of").agg(
        min_by("member_key", survivor_order).alias("surviving_key")
    )
    resolved = join_lookup(members, survivors, ["variant_of"], spread_by=["member_key"])
    key_mapping = materialize(
        resolved.select("dim_name", "member_key", "surviving_key")
    )
    merged = key_mapping.filter(col("member_key") != col("surviving_key"))

    def get_remapped_keys(dimension: Dimension) -> DataFrame:
        return merged.filter(col("dim_name") == dimension.name).select(
            "member_key", "surviving_key"
        )

    def stage_survivors(table: Table) -> StagedChange:
        if table == DIM_LOOKUP:
            removed_keys = merged.select("dim_name", "member_key")
        else:
            (dimension,) = (
                dimension for dimension in DIMENSIONS if dimension.table == table
            )
            removed_keys = get_remapped_keys(dimension).select(
                col("member_key").alias(dimension.key_column)
            )
        return warehouse.stage_replace(
            table,
            warehouse.read(table).join(removed_keys, removed_keys.columns, "left_anti"),
        )

    def stage_facts() -> StagedChange:
        lookups = [
            (get_remapped_keys(role.dimension).toDF(role.key, role.name), [role.key])
            for role in ROLES
        ]
        return warehouse.stage_replace(
            FACT,
            _apply_key_repairs(
                join_lookups(warehouse.read(FACT), lookups, ["encounter_key"])
            ),
        )

    dimension_tasks = (partial(stage_survivors, table) for table in DIMENSION_TABLES)
    warehouse.commit(*run_concurrently(warehouse.spark, stage_facts, *dimension_tasks))
    return key_mapping


def repair_fact_keys(warehouse: Warehouse) -> DataFrame:
    """Resolve UNKNOWN or orphaned foreign keys using the values in each fact's clean row.

    Missing dimension members are added. Returns one row per repaired key, with `old_key`, `new_key` and the values.
    """
    facts = warehouse.read(FACT)
    repairable = materialize(_find_repairable_keys(warehouse, facts))
    staged = stage_members(
        warehouse, repairable.select("dim_name", *VALUE_COLUMNS).distinct()
    )

    member_lookup = member_keys(
        read_dimension_members(warehouse, after=staged.changes), VALUE_COLUMNS
    )
    to_resolve = repairable.withColumn("natural_key", natural_key(VALUE_COLUMNS))
    repairs = materialize(
        join_lookup(
            to_resolve,
            member_lookup,
            ["dim_name", "natural_key"],
            spread_by=["encounter_key"],
        ).select(
            "encounter_key",
            "role_name",
            "old_key",
            col("member_key").alias("new_key"),
            *(empty_to_null(column).alias(column) for column in VALUE_COLUMNS),
        )
    )
    new_keys = repairs.groupBy("encounter_key").agg(
        *(
            F.max(when(col("role_name") == role.name, col("new_key"))).alias(role.name)
            for role in ROLES
        )
    )
    repaired = _apply_key_repairs(facts.join(new_keys, "encounter_key"))
    warehouse.commit(
        *staged.changes,
        warehouse.stage_upsert(FACT, repaired, ["encounter_key"], replacing=repairs),
    )
    return repairs


def _find_repairable_keys(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Return one row per fact and role with a repairable key, including the values it should reference."""

    def is_repairable(role: DimensionRole) -> Column:
        values = role.values[: len(role.attributes)]
        has_known_value = any_of(value != "" for value in values) & any_of(
            value != UNKNOWN for value in values
        )
        return has_known_value & (
            isnull(role.member) | (col(role.member)["unknown_flag"] == 1)
        )

    clean = warehouse.read(CLEAN).select(
        "record_hash", "silver_id", *feed.ATTRIBUTE_FIELDS
    )
    source_rows = keep_first(clean, ["record_hash"], "silver_id")
    enriched_facts = join_lookup(
        with_members(warehouse, facts),
        source_rows,
        ["record_hash"],
        ["encounter_key"],
        how="inner",
    )

    column_names = ["role_name", "dim_name", "old_key", "is_repairable", *VALUE_COLUMNS]
    role_exprs = (
        (
            role.name,
            role.dimension.name,
            col(role.key),
            is_repairable(role),
            *role.values,
        )
        for role in ROLES
    )
    return enriched_facts.select(
        "encounter_key", explode_rows(column_names, role_exprs)
    ).filter("is_repairable")


def _apply_key_repairs(facts: DataFrame) -> DataFrame:
    """Replace each foreign key with the value of the column named after its role, where that is not null."""
    return facts.withColumns(
        {role.key: coalesce(role.name, role.key) for role in ROLES}
    )
