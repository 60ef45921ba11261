"""Indexes for looking up records and runs without a full table scan.

Once a table has accumulated enough rows, two narrow indexes are written for their segments:

- `runs` maps runs to segments, so operations on a run list only the relevant directories.
- `records` stores each record hash as 32 bytes, bucketed by digest and sorted by incident month. An incremental
  batch is shuffled to match the buckets and joined against only its own months; the history is never shuffled.

Segments are immutable, so an index stays valid for those of its segments that are still in the table. Indexes of
similar size are merged to limit their number. Unindexed rows are normally few enough to broadcast. Only a bulk
load raises that limit, in proportion to its size, and then deduplicates against their digests with a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    md5,
    struct,
    unhex,
    when,
)

from sirenhouse.functions.times import month_key
from sirenhouse.operators.dedupe import exclude_existing_keys
from sirenhouse.operators.frames import union_all
from sirenhouse.operators.joins import join_lookup
from sirenhouse.operators.sizes import estimate_size_bytes
from sirenhouse.operators.spans import IdRange
from sirenhouse.sources.warehouse import (
    StagedChange,
    Warehouse,
    segment_name,
    segment_name_column,
)
from sirenhouse.tables import CLEAN, Table

MOST_UNINDEXED_ROWS = 200_000
# A bulk load scans up to this many stored rows per incoming row instead of indexing them first.
SCAN_FACTOR = 16
# Number of indexes in a size class that triggers a merge; also the bucket multiplier between size classes.
MERGE_FACTOR = 8
MAX_BUCKETS = MERGE_FACTOR**5
SMALL_TABLE_BYTES = 8 * 1024 * 1024


def record_month() -> Column:
    """Return a clean row's incident month if this library hashed it, in which case equal hashes imply equal months."""
    return when(isnotnull("bronze_id"), month_key("incident_date"))


def max_unindexed_scan_rows(span: IdRange) -> int:
    """Return how many unindexed rows the load of `span` may scan while keeping its cost proportional to its size."""
    return span.rows * SCAN_FACTOR if span.is_bulk else 0


def with_digest(rows: DataFrame) -> DataFrame:
    """Add a binary `digest` column that identifies records like record_hash does, in half the bytes."""
    return rows.withColumn("digest", _digest())


def exclude_existing_records(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    incoming_keys: DataFrame,
    span: IdRange,
    after: Sequence[StagedChange] = (),
) -> DataFrame:
    """Return the `rows` (unique by `digest`) not yet in `table`.

    `incoming_keys` is a cheap scan of their record hashes and months.
    """
    indexes, unindexed_paths = _refresh_indexes(
        warehouse, table, after, max_unindexed_scan_rows(span)
    )
    if indexes:
        months = [
            month
            for (month,) in incoming_keys.select("record_month").distinct().collect()
        ]
        month_filter = (
            lit(True)
            if None in months
            else isnull("record_month") | col("record_month").isin(months)
        )
        incoming_digests = with_digest(incoming_keys).select("digest").distinct()
        matched_dfs = (
            incoming_digests.repartition(
                _bucket_count(next(iter(index_group))), "digest"
            )
            .hint("merge")
            .join(
                _read_index_records(warehouse.spark, index_group).filter(month_filter),
                "digest",
            )
            for index_group in _group_by_size_class(indexes)
        )
        rows = exclude_existing_keys(rows, union_all(matched_dfs), ["digest"])
    if unindexed_paths:
        existing_digests = warehouse.read_pieces(table, unindexed_paths).select(
            _digest().alias("digest")
        )
        if (
            after
            or sum(warehouse.pieces(table)[path].rows for path in unindexed_paths)
            > MOST_UNINDEXED_ROWS
        ):
            return exclude_existing_keys(rows, existing_digests, ["digest"])
        # Safe to broadcast: at most MOST_UNINDEXED_ROWS digests of up to 32 bytes each.
        rows = rows.join(broadcast(existing_digests), "digest", "left_anti")
    return rows


def run_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct lowercase run IDs in `rows`."""
    return rows.select(lower("run_id").alias("run_id")).distinct()


def filter_by_runs(
    rows: DataFrame, runs: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the `rows` whose run_id is in `runs` (case-insensitive). Pass "left_anti" to exclude them instead."""
    spread_by = [column for column in rows.columns if column != "run_id"][:2]
    keyed_df = rows.withColumn("_run", lower("run_id"))
    return join_lookup(
        keyed_df, run_ids(runs).toDF("_run"), ["_run"], spread_by, how
    ).drop("_run")


def find_segments_for_runs(
    warehouse: Warehouse,
    table: Table,
    runs: DataFrame,
    after: Sequence[StagedChange] = (),
) -> list[str]:
    """Return the paths of the segments that contain any of `runs`, matching run_id case-insensitively."""
    indexes, unindexed_paths = _refresh_indexes(warehouse, table, after)
    mapping_dfs = (
        [_map_runs_to_segments(warehouse, table, unindexed_paths)]
        if unindexed_paths
        else []
    )
    if indexes:
        index_paths = (f"{index_path}/runs" for index_path in indexes)
        mapping_dfs.append(
            warehouse.spark.read.schema("run_id string, piece string").parquet(
                *index_paths
            )
        )
    if not mapping_dfs:
        return []
    matched_df = union_all(mapping_dfs).join(run_ids(runs), "run_id", "left_semi")
    segment_names = {
        row.piece for row in matched_df.select("piece").distinct().collect()
    }
    return [
        path
        for path in warehouse.pieces(table, after)
        if segment_name(table, path) in segment_names
    ]


def read_segments_for_runs(
    warehouse: Warehouse,
    table: Table,
    runs: DataFrame,
    after: Sequence[StagedChange] = (),
) -> DataFrame:
    """Read all rows of the segments from `find_segments_for_runs`. Skip the lookup for a small single-segment table."""
    if (
        len(warehouse.pieces(table, after)) == 1
        and estimate_size_bytes(df := warehouse.read(table, after)) <= SMALL_TABLE_BYTES
    ):
        return df
    return warehouse.read_pieces(
        table, find_segments_for_runs(warehouse, table, runs, after)
    )


def read_runs(
    warehouse: Warehouse,
    table: Table,
    runs: DataFrame,
    after: Sequence[StagedChange] = (),
) -> DataFrame:
    """Read the rows of `runs` (case-insensitive run_id), scanning only the segments that contain them."""
    return filter_by_runs(read_segments_for_runs(warehouse, table, runs, after), runs)


def stage_replace_runs(
    warehouse: Warehouse, table: Table, runs: DataFrame, rows: DataFrame | None = None
) -> StagedChange:
    """Stage a change that deletes all rows of `runs` and inserts `rows`, if given. Other segments are untouched."""
    paths = find_segments_for_runs(warehouse, table, runs)
    retained_df = filter_by_runs(warehouse.read_pieces(table, paths), runs, "left_anti")
    return warehouse.stage_replace(
        table, retained_df if rows is None else union_all([retained_df, rows]), paths
    )


def _digest() -> Column:
    """Decode record_hash to 32 bytes. Nonstandard values, which an export may contain, use their 16-byte MD5."""
    is_valid_hash = col("record_hash").rlike(r"\A[0-9A-F]{64}\z")
    return unhex(when(is_valid_hash, col("record_hash")).otherwise(md5("record_hash")))


def _map_runs_to_segments(
    warehouse: Warehouse, table: Table, paths: Sequence[str]
) -> DataFrame:
    run_files_df = warehouse.read_pieces(table, paths).select(
        "run_id", struct("_metadata.file_path").alias("_metadata")
    )
    return run_files_df.distinct().select(
        lower("run_id").alias("run_id"), segment_name_column(table)
    )


def _refresh_indexes(
    warehouse: Warehouse,
    table: Table,
    after: Sequence[StagedChange],
    max_scan_rows: int = 0,
) -> tuple[dict[str, list[str]], list[str]]:
    """Build or merge indexes as needed. Return the segment names per index and the paths of unindexed segments."""
    while paths_to_index := _select_segments_to_index(
        warehouse, table, max(max_scan_rows, MOST_UNINDEXED_ROWS)
    ):
        warehouse.note(
            table, paths_to_index, index=_write_index(warehouse, table, paths_to_index)
        )
    indexes, unindexed_paths = defaultdict(list), []
    for path, segment in warehouse.pieces(table, after).items():
        if segment.index:
            indexes[segment.index].append(segment_name(table, path))
        else:
            unindexed_paths.append(path)
    return indexes, unindexed_paths


def _select_segments_to_index(
    warehouse: Warehouse, table: Table, max_unindexed_rows: int
) -> list[str]:
    segments = warehouse.counted_pieces(table)
    by_size_class = defaultdict(list)
    for path, segment in segments.items():
        by_size_class[segment.index and _size_class(segment.index)].append(path)
    unindexed_paths = by_size_class.pop(None, [])
    if sum(segments[path].rows for path in unindexed_paths) > max_unindexed_rows:
        return unindexed_paths
    merge_candidates = (
        paths
        for paths in by_size_class.values()
        if len({segments[path].index for path in paths}) >= MERGE_FACTOR
    )
    return next(merge_candidates, [])


def _write_index(warehouse: Warehouse, table: Table, paths: list[str]) -> str:
    segments = warehouse.pieces(table)
    row_count = sum(segments[path].rows for path in paths)
    size_class = int(
        math.log(max(row_count / (MOST_UNINDEXED_ROWS + 1), 1), MERGE_FACTOR)
    )
    index_path = f"{warehouse.root}/{table.name}/index-{size_class}-{uuid4().hex}"
    _map_runs_to_segments(warehouse, table, paths).write.parquet(f"{index_path}/runs")
    if "record_hash" in table.columns:
        month_col = (
            record_month().alias("record_month") if table == CLEAN else "record_month"
        )
        records_df = warehouse.read_pieces(table, paths).select(
            _digest().alias("digest"), month_col, segment_name_column(table)
        )
        writer = (
            records_df.distinct()
            .repartition(_bucket_count(index_path), "digest")
            .write.format("parquet")
        )
        with _temp_external_table(warehouse.spark) as table_name:
            writer.bucketBy(_bucket_count(index_path), "digest").sortBy(
                "record_month"
            ).saveAsTable(table_name, path=f"{index_path}/records")
    return index_path


def _size_class(index_path: str) -> int:
    return int(index_path.rsplit("-", 2)[1])


def _bucket_count(index_path: str) -> int:
    return min(MERGE_FACTOR ** max(_size_class(index_path), 1), MAX_BUCKETS)


def _group_by_size_class(indexes: dict[str, list[str]]) -> list[dict[str, list[str]]]:
    """Group indexes whose paths differ only by ID, and which therefore have the same bucket count."""
    groups = defaultdict(dict)
    for index_path, segment_names in indexes.items():
        groups[index_path.rpartition("-")[0]][index_path] = segment_names
    return list(groups.values())


def _read_index_records(
    spark: SparkSession, indexes: dict[str, list[str]]
) -> DataFrame:
    first_path = next(iter(indexes))
    index_ids = ",".join(index_path.rpartition("-")[2] for index_path in indexes)
    location = f"{first_path.rpartition('-')[0]}-{{{index_ids}}}/records".replace(
        "\\", "\\\\"
    ).replace("'", "\\'")
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, record_month INT, piece STRING) USING parquet "
            f"CLUSTERED BY (digest) INTO {_bucket_count(first_path)} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).filter(
            col("piece").isin(
                [name for segment_names in indexes.values() for name in segment_names]
            )
        )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it deletes no files.
    """
    table_name = f"sirenhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
