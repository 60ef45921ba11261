"""Check that this library produces the same silver rows from raw data as the legacy loads it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, lower, struct, when

from sirenhouse import feed
from sirenhouse.operators.dedupe import keep_first
from sirenhouse.operators.frames import union_all
from sirenhouse.operators.joins import join_lookup
from sirenhouse.plans.archive import read_raw_history
from sirenhouse.plans.audit import read_with_normalized_run_ids
from sirenhouse.plans.silver import RAW_ROW_KEY, validate_raw_rows
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import CLEAN, REJECT

PARITY_COLUMNS = (*feed.TYPED_COLUMNS, "record_hash")


def silver_parity_check(spark: SparkSession, location: str) -> DataFrame:
    """Validate a migration by comparing each stored clean or rejected row with its reprocessed raw row.

    The `verdict` is NO_SOURCE if the raw row has expired, OTHER_LAYER if it would now go to the other table,
    DIFFERENT if the error type or any of the columns listed in `differing` has changed, and SAME otherwise.
    """
    warehouse = Warehouse.open(spark, location)
    layers = {"CLEAN": (CLEAN, PARITY_COLUMNS), "REJECT": (REJECT, ["error_type"])}
    stored = union_all(
        read_with_normalized_run_ids(warehouse, table).select(
            lit(layer).alias("layer"),
            col(table.id_column).alias("id"),
            *RAW_ROW_KEY,
            *columns,
        )
        for layer, (table, columns) in layers.items()
    )
    # Look up source rows by their lineage columns first, so only matches are fully read, cast and hashed.
    history = read_raw_history(warehouse).withColumn("run_id", lower("run_id"))
    deduplicated = keep_first(
        history.select(*RAW_ROW_KEY, "bronze_id"), RAW_ROW_KEY, "bronze_id"
    )
    source_ids = materialize(
        deduplicated.join(
            stored.select(*RAW_ROW_KEY).distinct(), list(RAW_ROW_KEY)
        ).select("bronze_id")
    )
    sources = validate_raw_rows(
        join_lookup(
            history, source_ids, ["bronze_id"], spread_by=["bronze_id"], how="left_semi"
        )
    )
    sources = materialize(
        sources.select(
            *RAW_ROW_KEY,
            struct("bronze_id", "error_type", *PARITY_COLUMNS).alias("source"),
        )
    )

    source = col("source")
    is_clean = col("layer") == "CLEAN"
    is_valid = source.isNotNull() & source["error_type"].isNull()
    changed_columns = concat_ws(
        ",",
        *(when(~source[name].eqNullSafe(col(name)), name) for name in PARITY_COLUMNS),
    )
    parity_status = (
        when(source.isNull(), "NO_SOURCE")
        .when(is_clean != is_valid, "OTHER_LAYER")
        .when(
            (col("differing") != "") | (col("error_type") != source["error_type"]),
            "DIFFERENT",
        )
        .otherwise("SAME")
    )
    joined = join_lookup(stored, sources, RAW_ROW_KEY, spread_by=["id"])
    return joined.withColumn(
        "differing", when(is_clean & is_valid, changed_columns)
    ).select(
        "layer",
        col("id").alias("stored_id"),
        "source.bronze_id",
        source["record_hash"].alias("source_hash"),
        source["error_type"].alias("source_error"),
        "differing",
        parity_status.alias("verdict"),
    )
