"""Raw archive: moves rows that silver has processed from the raw table into monthly partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    isnull,
    sha2,
    to_json,
    unhex,
    when,
)

from sirenhouse.operators.spans import IdRange
from sirenhouse.plans.bookmark import SILVER_JOB, read_bookmarks, stage_bookmark
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import Warehouse, segment_name, segment_name_column
from sirenhouse.tables import RAW, RAW_ARCHIVE

ARCHIVE_JOB = "raw_archive"


class ArchiveMismatchError(RuntimeError):
    """Raised when the archived rows do not exactly match the source rows."""


def read_raw_history(warehouse: Warehouse) -> DataFrame:
    """Return all raw rows, plus the archived rows whose ids are no longer in the raw table."""
    raw = warehouse.read(RAW)
    if not warehouse.pieces(RAW_ARCHIVE):
        return raw
    archived = warehouse.read(RAW_ARCHIVE).join(
        raw.select("bronze_id").hint("merge"), "bronze_id", "left_anti"
    )
    return raw.unionByName(archived)


def archive_raw_rows(warehouse: Warehouse) -> DataFrame:
    """Move raw rows at or below the silver bookmark to the archive, and advance the archive bookmark.

    The copies are committed, read back and verified before a second commit deletes the originals, so an interrupted
    run is safe to retry. Returns the bronze_id and `outcome` of each moved row: MOVED if it was not yet archived,
    CONFIRMED if an identical copy existed, and REPLACED if the existing copy differed.
    """
    bookmarks = read_bookmarks(warehouse)
    is_processed = col("bronze_id") <= bookmarks[SILVER_JOB]
    processed = warehouse.read(RAW).filter(is_processed)
    id_range = IdRange.of(processed, "bronze_id")
    source_checksums = materialize(
        processed.select("bronze_id", _row_checksum().alias("original"))
    )

    def join_archive_checksums() -> DataFrame:
        archive_checksums = id_range.cut(warehouse.read(RAW_ARCHIVE)).select(
            "bronze_id", _row_checksum().alias("copy")
        )
        return source_checksums.join(
            archive_checksums.hint("merge"), "bronze_id", "left"
        )

    checksums_match = equal_null("original", "copy")
    outcome = (
        when(isnull("copy"), "MOVED")
        .when(checksums_match, "CONFIRMED")
        .otherwise("REPLACED")
    )
    outcomes = join_archive_checksums().select("bronze_id", outcome.alias("outcome"))

    if id_range.rows:
        warehouse.commit(
            warehouse.stage_upsert(
                RAW_ARCHIVE, processed, ["bronze_id"], replacing=source_checksums
            )
        )
    if exported := [
        path
        for path in warehouse.pieces(RAW_ARCHIVE)
        if not segment_name(RAW_ARCHIVE, path)
    ]:
        warehouse.commit(
            warehouse.stage_replace(
                RAW_ARCHIVE, warehouse.read_pieces(RAW_ARCHIVE, exported), exported
            )
        )

    copy_count, match_count = (
        join_archive_checksums().agg(count("copy"), count_if(checksums_match)).first()
    )
    if not copy_count == match_count == id_range.rows:
        raise ArchiveMismatchError(
            f"{id_range.rows} raw rows have {copy_count} archived copies, of which {match_count} are equal"
        )
    if id_range.rows:
        segment_names = {
            row.piece
            for row in processed.select(segment_name_column(RAW)).distinct().collect()
        }
        paths = [
            path
            for path in warehouse.pieces(RAW)
            if segment_name(RAW, path) in segment_names
        ]
        warehouse.commit(
            warehouse.stage_replace(
                RAW, warehouse.read_pieces(RAW, paths).filter(~is_processed), paths
            ),
            stage_bookmark(
                warehouse,
                max(bookmarks.get(ARCHIVE_JOB, 0), id_range.last_id),
                ARCHIVE_JOB,
            ),
        )
    return outcomes


def _row_checksum() -> Column:
    """Hash all raw columns as is. Unlike the record hash, this is sensitive to padding and to null versus empty."""
    return unhex(
        sha2(to_json(array(*(col(name).cast("string") for name in RAW.columns))), 256)
    )
