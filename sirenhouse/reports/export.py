"""Export the star schema as a single denormalized Parquet table for BI tools."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sirenhouse import feed
from sirenhouse.functions.times import is_weekend, key_date, month_start
from sirenhouse.operators.sizes import estimate_partition_count
from sirenhouse.scratch import scratch_folder
from sirenhouse.sources.folders import Folders
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import with_attributes
from sirenhouse.tables import BIGINT, BOOLEAN, DATE, DATE_KEYS, FACT, TEXT, Table

# Target bytes of stored fact data per exported file.
TARGET_FILE_BYTES = 128 * 1024 * 1024
POINTER_DIR = "_current"

_DATE_COLUMN_KEYS = {key.removesuffix("_key"): key for key in DATE_KEYS.values()}
_PASSTHROUGH_COLUMNS = (
    *feed.MINUTE_FIELDS,
    *feed.FLAG_FIELDS,
    "run_id",
    "file_name",
    "source_row_number",
    "record_hash",
)

FLAT_ENCOUNTERS = Table(
    "encounters",
    {
        "encounter_key": BIGINT,
        "incident_month": DATE,
        "is_weekend": BOOLEAN,
        **dict.fromkeys(_DATE_COLUMN_KEYS, DATE),
        **dict.fromkeys(feed.ATTRIBUTE_FIELDS, TEXT),
        **{column: FACT.columns[column] for column in _PASSTHROUGH_COLUMNS},
    },
)


class IncompleteExportError(RuntimeError):
    """Raised when the export's row count does not match the fact table's."""


def star_flat_export(spark: SparkSession, location: str) -> DataFrame:
    """Export the star schema to a scratch folder and read the result back."""
    return export_star(
        Warehouse.open(spark, location), scratch_folder(spark, "curated")
    )


def export_star(warehouse: Warehouse, curated: str) -> DataFrame:
    """Write one row per fact to a new folder in `<curated>/encounters` and read it back.

    The output is partitioned by incident month. Once the row count is verified, a pointer file in `_current`
    publishes the export to readers; see `current_export_path`. No data is moved, and a failure at any point
    leaves the previous export intact.
    """
    folders = Folders(warehouse.spark, f"{curated}/{FLAT_ENCOUNTERS.name}")
    version = len(_list_pointer_files(folders)) + 1
    export_dir = f"export-{version}-{uuid4().hex}"
    facts = warehouse.read(FACT)
    denormalized = (
        with_attributes(warehouse, facts, feed.ATTRIBUTE_FIELDS)
        .withColumns(
            {column: key_date(key) for column, key in _DATE_COLUMN_KEYS.items()}
        )
        .withColumns(
            {
                "incident_month": month_start("incident_date"),
                "is_weekend": is_weekend("incident_date"),
            }
        )
        .to(FLAT_ENCOUNTERS.schema)
    )
    # Range partitioning keeps the file count per month low and spreads a skewed month or day across tasks.
    repartitioned = denormalized.repartitionByRange(
        estimate_partition_count(facts, TARGET_FILE_BYTES),
        "incident_date",
        "encounter_key",
    )
    repartitioned.write.partitionBy("incident_month").parquet(
        f"{folders.root}/{export_dir}"
    )

    exported = warehouse.spark.read.schema(FLAT_ENCOUNTERS.schema).parquet(
        f"{folders.root}/{export_dir}"
    )
    written_count = exported.count()
    expected_count = facts.count()
    if written_count != expected_count:
        raise IncompleteExportError(
            f"wrote {written_count} rows for {expected_count} facts to {folders.root}/{export_dir}"
        )
    folders.create_text(f"{POINTER_DIR}/{version:010d}", export_dir)
    return exported.select(*FLAT_ENCOUNTERS.columns)


def current_export_path(spark: SparkSession, curated: str) -> str:
    """Return the path of the latest complete export, from the highest-numbered pointer file in `_current`."""
    folders = Folders(spark, f"{curated}/{FLAT_ENCOUNTERS.name}")
    if not (pointers := _list_pointer_files(folders)):
        raise FileNotFoundError(f"no complete export in {folders.root}")
    return f"{folders.root}/{folders.read_text(f'{POINTER_DIR}/{pointers[-1]}')}"


def _list_pointer_files(folders: Folders) -> list[str]:
    return [name for name in folders.names(POINTER_DIR) if name.isdigit()]
