"""Dimension member loading and surrogate key lookup for clean rows.

A member's key never changes once assigned. If several current members match a row, the lowest key is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from sirenhouse import feed
from sirenhouse.functions.text import empty_to_null
from sirenhouse.operators.dedupe import keep_first, exclude_existing_keys
from sirenhouse.operators.frames import (
    single_row_df,
    translate,
    explode_rows,
    union_all,
)
from sirenhouse.operators.joins import join_lookups
from sirenhouse.operators.ordering import with_surrogate_keys
from sirenhouse.operators.parallel import run_concurrently
from sirenhouse.operators.versions import OPEN_END, OPEN_START
from sirenhouse.scratch import materialize_observed
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.star import (
    DIMENSIONS,
    ROLES,
    UNKNOWN,
    VALUE_COLUMNS,
    Dimension,
    read_dimension_members,
    natural_key,
)
from sirenhouse.tables import Table


@dataclass(frozen=True)
class StagedMembers:
    """Uncommitted new members, and the UNKNOWN key that each dimension will have after the commit."""

    changes: list[StagedChange]
    unknown_keys: dict[str, int]


def extract_candidate_members(
    clean: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the distinct (dim_name, *VALUE_COLUMNS) across all roles in one scan of `clean`, with '' for null."""
    role_values = (
        (role.dimension.name, *role.values)
        for role in ROLES
        if role.dimension in dimensions
    )
    return (
        clean.select(explode_rows(["dim_name", *VALUE_COLUMNS], role_values))
        .filter(_has_any_value())
        .distinct()
    )


def find_missing_members(
    candidates: DataFrame, members: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return the `candidates` that match no current member, keeping the first in sort order for each natural key."""
    join_keys = ["dim_name", "natural_key"]
    key_expr = natural_key(VALUE_COLUMNS, ignore_case)
    candidates = candidates.withColumn("natural_key", key_expr)
    if ignore_case:
        candidates = keep_first(candidates, join_keys, *VALUE_COLUMNS)
    return exclude_existing_keys(
        candidates,
        members.filter("is_current").withColumn("natural_key", key_expr),
        join_keys,
    ).drop("natural_key")


def stage_members(
    warehouse: Warehouse,
    candidates: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    afresh: bool = False,
    ignore_case: bool = False,
) -> StagedMembers:
    """Stage missing members, seeding UNKNOWN first. With `afresh`, drop all existing members except UNKNOWN."""
    is_retained = col("unknown_flag") == 1 if afresh else lit(True)
    members = read_dimension_members(warehouse, dimensions).filter(is_retained)
    max_keys, unknown_keys = _collect_max_and_unknown_keys(members, dimensions)

    seed_rows = []
    for dimension in dimensions:
        if unknown_keys[dimension.name] is None:
            unknown_keys[dimension.name] = max_keys[dimension.name] = (
                max_keys[dimension.name] + 1
            )
            seed_rows.append(
                _unknown_member(warehouse, dimension, unknown_keys[dimension.name])
            )

    missing_members = find_missing_members(
        candidates, union_all([members, *seed_rows]), ignore_case
    )
    new_members, counts = materialize_observed(
        union_all([_assign_member_keys(missing_members, max_keys), *seed_rows]),
        **{
            dimension.name: count_if(col("dim_name") == dimension.name)
            for dimension in dimensions
        },
    )

    def stage(table: Table) -> StagedChange:
        rows = _to_dimension_schema(
            new_members,
            [dimension for dimension in dimensions if dimension.table == table],
        )
        if afresh:
            return warehouse.stage_replace(
                table, union_all([warehouse.read(table).filter(is_retained), rows])
            )
        return warehouse.stage_append(table, rows)

    tables = dict.fromkeys(
        dimension.table for dimension in dimensions if afresh or counts[dimension.name]
    )
    return StagedMembers(
        run_concurrently(warehouse.spark, *(partial(stage, table) for table in tables)),
        unknown_keys,
    )


def member_keys(
    members: DataFrame, value_columns: Sequence[str], ignore_case: bool = False
) -> DataFrame:
    """Build a lookup from (dim_name, natural_key) to the lowest current `member_key`."""
    current_members = members.filter(col("is_current") & _has_any_value())
    grouped = current_members.groupBy(
        "dim_name", natural_key(value_columns, ignore_case).alias("natural_key")
    )
    return grouped.agg(F.min("member_key").alias("member_key"))


def with_member_keys(
    warehouse: Warehouse,
    clean: DataFrame,
    staged: StagedMembers,
    ignore_case: bool = False,
) -> DataFrame:
    """Replace the eleven attribute columns with seven surrogate keys, using UNKNOWN for roles with no values."""
    keys_by_dim = {
        dimension: member_keys(
            dimension.members(warehouse, staged.changes), dimension.values, ignore_case
        )
        for dimension in DIMENSIONS
    }
    lookups = [
        (
            keys_by_dim[role.dimension].drop("dim_name").toDF(role.member, role.key),
            [role.member],
        )
        for role in ROLES
    ]
    join_keys = {
        role.member: natural_key(role.attributes, ignore_case) for role in ROLES
    }
    keyed = join_lookups(
        clean.withColumns(join_keys).drop(*feed.ATTRIBUTE_FIELDS),
        lookups,
        spread_by=["silver_id"],
    )
    return keyed.drop(*join_keys).fillna(
        {role.key: staged.unknown_keys[role.dimension.name] for role in ROLES}
    )


def _has_any_value() -> Column:
    return greatest(*VALUE_COLUMNS) != ""


def _collect_max_and_unknown_keys(
    members: DataFrame, dimensions: Sequence[Dimension]
) -> tuple[dict, dict]:
    """Return the maximum key (at least 0) and the lowest UNKNOWN key (or None), each by dimension name."""
    unknown_key = when(col("unknown_flag") == 1, col("member_key"))
    key_stats = members.groupBy("dim_name").agg(
        F.max("member_key").alias("last"), F.min(unknown_key).alias("unknown")
    )
    max_keys = {dimension.name: 0 for dimension in dimensions}
    unknown_keys = dict.fromkeys(max_keys)
    for row in key_stats.collect():
        max_keys[row.dim_name], unknown_keys[row.dim_name] = (
            max(row.last, 0),
            row.unknown,
        )
    return max_keys, unknown_keys


def _unknown_member(warehouse: Warehouse, dimension: Dimension, key: int) -> DataFrame:
    values = dict.fromkeys(dimension.values, UNKNOWN)
    return single_row_df(
        warehouse.spark,
        dim_name=dimension.name,
        member_key=key,
        unknown_flag=1,
        is_current=True,
        **values,
    )


def _assign_member_keys(
    missing_members: DataFrame, max_keys: Mapping[str, int]
) -> DataFrame:
    return with_surrogate_keys(
        missing_members, ["dim_name", *VALUE_COLUMNS], "number"
    ).select(
        "dim_name",
        (translate("dim_name", max_keys) + col("number")).alias("member_key"),
        *(empty_to_null(column).alias(column) for column in VALUE_COLUMNS),
        lit(0).alias("unknown_flag"),
        lit(True).alias("is_current"),
    )


def _to_dimension_schema(
    members: DataFrame, table_dimensions: Sequence[Dimension]
) -> DataFrame:
    column_mapping = {
        common: stored for stored, common in table_dimensions[0].common_names.items()
    }
    return (
        members.filter(
            col("dim_name").isin([dimension.name for dimension in table_dimensions])
        )
        .withColumnsRenamed(column_mapping)
        .withColumns(
            {"effective_start": lit(OPEN_START), "effective_end": lit(OPEN_END)}
        )
    )
