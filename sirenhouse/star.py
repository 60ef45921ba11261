"""Star schema dimensions, their roles in the fact table, and helpers for joining facts to them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, lower, rtrim, struct, when

from sirenhouse.functions.reuse import built_once
from sirenhouse.functions.text import null_to_empty
from sirenhouse.operators.frames import explode_rows, union_all
from sirenhouse.operators.joins import join_lookups
from sirenhouse.sources.warehouse import StagedChange, Warehouse
from sirenhouse.tables import (
    DIM_COMPLAINT,
    DIM_LOOKUP,
    DIM_PROVIDER,
    DIM_SYMPTOM,
    FACT,
    Table,
)

# Fills every value column of the unknown member, which represents a missing attribute.
UNKNOWN = "UNKNOWN"

# Dimensions have up to three value columns. These generic names give them a common schema.
VALUE_COLUMNS = ("value_1", "value_2", "value_3")


@dataclass(frozen=True)
class Dimension:
    """The table and columns that store a dimension. The three single-value dimensions share `dim_lookup`."""

    name: str
    table: Table
    key_column: str
    value_columns: tuple[str, ...]
    # Maximum length of a value in the declared dimension columns, in characters.
    width: int = 255

    @property
    def values(self) -> tuple[str, ...]:
        return VALUE_COLUMNS[: len(self.value_columns)]

    @property
    def common_names(self) -> dict[str, str]:
        """Map the key and value columns to their names in the common dimension schema."""
        return {
            self.key_column: "member_key",
            **dict(zip(self.value_columns, VALUE_COLUMNS)),
        }

    def stored_rows(
        self, warehouse: Warehouse, after: Sequence[StagedChange] = ()
    ) -> DataFrame:
        df = warehouse.read(self.table, after)
        return (
            df.filter(col("dim_name") == self.name) if self.table == DIM_LOOKUP else df
        )

    def members(
        self, warehouse: Warehouse, after: Sequence[StagedChange] = ()
    ) -> DataFrame:
        """Return the members in the common dimension schema. Only providers can have non-current rows."""
        return self.stored_rows(warehouse, after).select(self._common_form())

    @built_once
    def _common_form(self) -> list[Column]:
        validity_columns = [lit(True).alias("is_current")]
        if self.table == DIM_PROVIDER:
            validity_columns = [
                col("is_current"),
                col("effective_start"),
                col("effective_end"),
            ]
        return [
            lit(self.name).alias("dim_name"),
            *(
                col(stored_name).alias(common_name)
                for stored_name, common_name in self.common_names.items()
            ),
            *(
                lit(None).cast("string").alias(missing_column)
                for missing_column in VALUE_COLUMNS[len(self.values) :]
            ),
            col("unknown_flag"),
            *validity_columns,
        ]


@dataclass(frozen=True)
class DimensionRole:
    """A dimension foreign key in the fact table and the clean-table attributes it represents."""

    name: str
    dimension: Dimension
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def member(self) -> str:
        """Name of the struct column that `with_members` adds for this role."""
        return f"{self.name}_member"

    @property
    @built_once
    def values(self) -> list[Column]:
        """This role's three value expressions over the clean table, with '' for null or unused attributes."""
        return [
            *map(null_to_empty, self.attributes),
            *[lit("")] * (len(VALUE_COLUMNS) - len(self.attributes)),
        ]


COUNTY = Dimension("county", DIM_LOOKUP, "member_key", ("member_name",), width=100)
COMPLAINT = Dimension(
    "complaint",
    DIM_COMPLAINT,
    "complaint_key",
    ("chief_complaint_dispatch", "chief_complaint_anatomic_loc"),
)
SYMPTOM = Dimension(
    "symptom",
    DIM_SYMPTOM,
    "symptom_key",
    ("primary_symptom", "provider_impression_primary"),
)
PROVIDER = Dimension(
    "provider",
    DIM_PROVIDER,
    "provider_key",
    ("provider_type_structure", "provider_type_service", "provider_type_service_level"),
)
DISPOSITION = Dimension("disposition", DIM_LOOKUP, "member_key", ("member_name",))
DESTINATION_TYPE = Dimension(
    "destination_type", DIM_LOOKUP, "member_key", ("member_name",)
)
DIMENSIONS = (COUNTY, COMPLAINT, SYMPTOM, PROVIDER, DISPOSITION, DESTINATION_TYPE)

ROLES = (
    DimensionRole("county", COUNTY, ("incident_county",)),
    DimensionRole("complaint", COMPLAINT, COMPLAINT.value_columns),
    DimensionRole("symptom", SYMPTOM, SYMPTOM.value_columns),
    DimensionRole("provider", PROVIDER, PROVIDER.value_columns),
    DimensionRole("disposition_ed", DISPOSITION, ("disposition_ed",)),
    DimensionRole("disposition_hospital", DISPOSITION, ("disposition_hospital",)),
    DimensionRole("destination_type", DESTINATION_TYPE, ("destination_type",)),
)


@built_once
def natural_key(columns: tuple[str, ...], ignore_case: bool = False) -> Column:
    """Build the natural key used to match members. Matching is exact, except that null equals the empty string.

    With `ignore_case`, case and trailing spaces are also ignored, as in a case-insensitive database.
    """
    values = [
        null_to_empty(lower(rtrim(column)) if ignore_case else column)
        for column in columns
    ]
    return (
        struct(*(value.alias(name) for value, name in zip(values, VALUE_COLUMNS)))
        if len(values) > 1
        else values[0]
    )


def read_dimension_members(
    warehouse: Warehouse,
    dimensions: Iterable[Dimension] = DIMENSIONS,
    after: Sequence[StagedChange] = (),
) -> DataFrame:
    """Union the members of `dimensions`, with `dim_name` identifying each row's dimension."""
    return union_all(dimension.members(warehouse, after) for dimension in dimensions)


def count_references(facts_df: DataFrame, count_column: str = "fact_refs") -> DataFrame:
    """Count fact references to each (dim_name, member_key) across all roles."""
    group_keys = ["dim_name", "member_key"]
    references_df = facts_df.select(
        explode_rows(
            group_keys, ((role.dimension.name, col(role.key)) for role in ROLES)
        )
    )
    return references_df.groupBy(*group_keys).agg(count("*").alias(count_column))


def with_members(
    warehouse: Warehouse,
    facts_df: DataFrame,
    roles: Iterable[DimensionRole] = ROLES,
    salt_by: Sequence[str] = ("encounter_key",),
) -> DataFrame:
    """Add each role's `member` column: a struct of the member's values and `unknown_flag`, or null if unmatched.

    `facts_df` may also hold aggregates by member key. `salt_by` is passed to `join_lookups`.
    """
    lookups = []
    for role in roles:
        dimension = role.dimension
        member_struct = struct(*dimension.value_columns, "unknown_flag")
        members_df = (
            dimension.stored_rows(warehouse)
            .select(dimension.key_column, member_struct)
            .toDF(role.key, role.member)
        )
        lookups.append((members_df, [role.key]))
    return join_lookups(facts_df, lookups, salt_by)


def with_attributes(
    warehouse: Warehouse,
    facts_df: DataFrame,
    attributes: Sequence[str],
    salt_by: Sequence[str] = ("encounter_key",),
) -> DataFrame:
    """Add dimension attributes under their clean-table names. Unmatched keys resolve to UNKNOWN."""
    roles = [role for role in ROLES if set(role.attributes) & set(attributes)]
    attribute_columns = {
        attribute: when(isnull(role.member), UNKNOWN).otherwise(
            col(role.member)[value_column]
        )
        for role in roles
        for attribute, value_column in zip(
            role.attributes, role.dimension.value_columns
        )
        if attribute in attributes
    }
    enriched_df = with_members(warehouse, facts_df, roles, salt_by).withColumns(
        attribute_columns
    )
    return enriched_df.drop(*(role.member for role in roles))


def read_star(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Read the fact table with the given dimension `attributes` joined in."""
    return with_attributes(warehouse, warehouse.read(FACT), attributes)
