"""Dry run: count the rows that the next load would add, using the load's own logic without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, lit

from sirenhouse import feed
from sirenhouse.operators.dedupe import exclude_existing_keys
from sirenhouse.operators.frames import df_from_values, explode_rows, union_all
from sirenhouse.plans.bookmark import read_increment
from sirenhouse.plans.dimensions import find_missing_members
from sirenhouse.plans.gold import unpublished_rows
from sirenhouse.plans.silver import (
    validate_raw_rows,
    deduplicate_valid_records,
    find_new_rejects,
    exclude_withdrawn_runs,
)
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import DIMENSIONS, ROLES, VALUE_COLUMNS, read_dimension_members
from sirenhouse.tables import CLEAN, FACT, REJECT

TARGETS = ("clean", "reject", "fact", *(dimension.name for dimension in DIMENSIONS))


def preview_load(warehouse: Warehouse) -> DataFrame:
    """Return `rows_to_add` per `target` for the next silver and gold load with the default options.

    Record hashes for the clean and fact tables are treated like dimension members. This lets each row produce
    its candidates for all targets in a single pass, so the increment is cast and hashed only once.
    """
    increment = validate_raw_rows(
        exclude_withdrawn_runs(warehouse, read_increment(warehouse))
    )
    new_clean = exclude_existing_keys(
        deduplicate_valid_records(increment), warehouse.read(CLEAN), ["record_hash"]
    )
    new_clean = new_clean.withColumn("new_hash", col("record_hash"))
    to_publish = union_all(
        [
            unpublished_rows(warehouse, FACT).select(
                "record_hash", *feed.ATTRIBUTE_FIELDS
            ),
            new_clean,
        ]
    )

    candidate_exprs = [
        ("clean", col("new_hash"), "", ""),
        ("fact", col("record_hash"), "", ""),
        *((role.dimension.name, *role.values) for role in ROLES),
    ]
    candidates = to_publish.select(
        explode_rows(["dim_name", *VALUE_COLUMNS], candidate_exprs)
    )
    candidates = candidates.filter(
        (greatest(*VALUE_COLUMNS) != "") | (col("dim_name") == "fact")
    ).distinct()
    published = warehouse.read(FACT).select(
        lit("fact").alias("dim_name"),
        col("record_hash").alias(VALUE_COLUMNS[0]),
        lit(True).alias("is_current"),
    )
    missing = find_missing_members(
        candidates, union_all([read_dimension_members(warehouse), published])
    )

    added_flag = lit(1).alias("added")
    additions = [
        missing.select(col("dim_name").alias("target"), added_flag),
        find_new_rejects(increment, warehouse.read(REJECT)).select(
            lit("reject").alias("target"), added_flag
        ),
        df_from_values(warehouse.spark, "target", TARGETS),
    ]
    return (
        union_all(additions).groupBy("target").agg(count("added").alias("rows_to_add"))
    )
