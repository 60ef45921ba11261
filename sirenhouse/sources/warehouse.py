"""Parquet tables with atomic commits.

Plain Parquet directories do not support updates and expose partial writes. A load therefore *stages* each new
table segment in a new directory, then *commits* a small JSON manifest that lists every table's current segments.
Nothing is overwritten or deleted: readers keep a consistent snapshot, a failed load leaves the last commit
intact, and a clone of a warehouse shares its files. Updates are copy-on-write and replace whole segments.

    <root>/_commits/0000000042.json
    <root>/ems_clean/<segment>/part-*.parquet
"""

from __future__ import annotations

import json
import math
import re
import threading
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from sirenhouse.functions.times import month_key
from sirenhouse.operators.frames import empty_df
from sirenhouse.operators.sizes import estimate_size_bytes, with_join_hint
from sirenhouse.scratch import scratch_folder, write_observed
from sirenhouse.sources.folders import Folders
from sirenhouse.tables import ALL_TABLES, Table

COMMIT_FILE = "_commits/{:010d}.json"

# Up to this size, rewriting a table is cheaper than finding the affected segments.
SMALL_TABLE_BYTES = 8 * 1024 * 1024
# Target size of rewritten segments, which limits how much data the next change has to rewrite.
FOLDER_BYTES = 16 * 1024**3
# Segments below this row count are compacted once a table has more than MAX_SMALL_SEGMENTS of them.
SMALL_SEGMENT_ROWS = 1_000_000
MAX_SMALL_SEGMENTS = 24
MERGED_FILE_BYTES = 32 * 1024 * 1024

Watermarks = Mapping[tuple[Table, str], int | None]


class ConcurrentLoadError(RuntimeError):
    """Another process has committed since this one opened the warehouse."""


class Segment(NamedTuple):
    """Metadata for one directory of a table: its row count, an upper bound on its IDs, and its index path."""

    rows: int | None = None
    top_id: int | None = None
    index: str | None = None


@dataclass(frozen=True)
class StagedChange:
    """Segments that are written but not yet committed, and the paths of the segments they replace."""

    table: Table
    pieces: Mapping[str, Segment]
    replaces: Collection[str] = ()

    @property
    def rows(self) -> int:
        return sum(segment.rows for segment in self.pieces.values())


def segment_name(table: Table, path: str) -> str:
    """Return a segment's name relative to its table directory, or an empty string for an export."""
    match = re.search(_segment_pattern(table), path)
    return match[1] if match else ""


def segment_name_column(table: Table) -> Column:
    """Return a column with the `segment_name` of each row in a file scan."""
    return regexp_extract("_metadata.file_path", _segment_pattern(table), 1).alias(
        "piece"
    )


def _segment_pattern(table: Table) -> str:
    return rf"/{table.name}/([0-9a-f]{{32}}(?:/folder=[^/]+)?)(?:/[^/]+)?$"


class Warehouse:
    """The tables under one root directory. Supports a single writer process at a time.

    A root without commits may contain an export, with one `<table name>.parquet` per table. Those files become
    the tables' initial segments. A table without segments reads as empty, so tables need not be created first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folders = Folders(spark, root)
        self._lock = threading.RLock()
        self.root = self._folders.root
        self.version = self._latest_version()
        self._pieces: dict[str, dict[str, Segment]] = {}
        self._marks: dict[str, dict[str, int | None]] = {}

        if self.version:
            manifest_json = self._folders.read_text(COMMIT_FILE.format(self.version))
            # Rebase paths, since the warehouse may have been moved or restored elsewhere after the commit.
            root_prefixes = (
                json.dumps(f"{root}/").strip('"')
                for root in (json.loads(manifest_json)["root"], self.root)
            )
            manifest = json.loads(manifest_json.replace(*root_prefixes))
            self._marks = manifest["marks"]
            for name, segments in manifest["pieces"].items():
                self._pieces[name] = {
                    path: Segment(*metadata) for path, metadata in segments.items()
                }
        else:
            exported_tables = [
                table.name
                for table in ALL_TABLES
                if self._folders.exists(f"{table.name}.parquet")
            ]
            self._pieces = {
                name: {f"{self.root}/{name}.parquet": Segment()}
                for name in exported_tables
            }

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing warehouse or export. A mistyped path fails here instead of reading as empty."""
        warehouse = cls(spark, root)
        if not warehouse.version and not warehouse._pieces:
            raise FileNotFoundError(f"no warehouse tables in {root}")
        return warehouse

    @classmethod
    def sandbox(
        cls,
        spark: SparkSession,
        source: str | None = None,
        tables: Iterable[Table] = ALL_TABLES,
    ) -> Self:
        """Create a warehouse in scratch storage, either empty or as a shallow clone of `tables` from `source`.

        It shares the source's files instead of copying them, and loads into it never affect the source.
        """
        sandbox = cls(spark, scratch_folder(spark, "warehouse"))
        if source is not None:
            source_warehouse = cls.open(spark, source)
            table_names = {table.name for table in tables}
            sandbox._pieces = {
                name: segments
                for name, segments in source_warehouse._pieces.items()
                if name in table_names
            }
            sandbox._marks = {
                name: watermarks
                for name, watermarks in source_warehouse._marks.items()
                if name in table_names
            }
            sandbox.commit()
        return sandbox

    # Reading

    def read(self, table: Table, after: Sequence[StagedChange] = ()) -> DataFrame:
        """Read the table as last committed, with any staged changes in `after` applied.

        The DataFrame is a snapshot and is unaffected by later commits.
        """
        return self.read_pieces(table, self.pieces(table, after))

    def read_above(self, table: Table, last_id: int | None) -> DataFrame:
        """Read rows with an ID above `last_id`, or all rows if it is None. Older segments are pruned before listing."""
        if last_id is None:
            return self.read(table)
        segments = self.pieces(table)
        paths = [
            path
            for path, segment in segments.items()
            if segment.top_id is None or segment.top_id > last_id
        ]
        return self.read_pieces(table, paths).filter(col(table.id_column) > last_id)

    def read_month(self, table: Table, month: date) -> DataFrame:
        """Read the given date's month from a month-partitioned table. Other partitions are pruned before listing."""
        partition_suffix = f"/folder={month.year * 100 + month.month}"
        paths = [
            path
            for path in self.pieces(table)
            if path.endswith(partition_suffix) or not segment_name(table, path)
        ]
        return self.read_pieces(table, paths).filter(
            _month_number(table) == month.year * 100 + month.month
        )

    def read_change(self, change: StagedChange) -> DataFrame:
        """Read the rows written by `change`."""
        return self.read_pieces(change.table, change.pieces)

    def read_pieces(self, table: Table, paths: Collection[str]) -> DataFrame:
        return (
            self.spark.read.schema(table.schema).parquet(*paths)
            if paths
            else empty_df(self.spark, table.schema)
        )

    def pieces(
        self, table: Table, after: Sequence[StagedChange] = ()
    ) -> Mapping[str, Segment]:
        """Return the table's segments, keyed by path."""
        return self._pieces_after(after).get(table.name, {})

    def counted_pieces(self, table: Table) -> Mapping[str, Segment]:
        """Return the segments with row counts and max IDs populated. Only an export needs a one-time scan."""
        for path, segment in self.pieces(table).items():
            if segment.rows is None:
                self.note(
                    table,
                    [path],
                    **self.read_pieces(table, [path])
                    .agg(*_write_metrics(table))
                    .first()
                    .asDict(),
                )
        return self.pieces(table)

    def count(self, table: Table) -> int:
        return sum(segment.rows for segment in self.counted_pieces(table).values())

    def note(
        self, table: Table, paths: Iterable[str], **metadata: int | str | None
    ) -> None:
        """Update segment metadata in memory. The next commit persists it."""
        with self._lock:
            segments = self._pieces[table.name]
            self._pieces[table.name] = segments | {
                path: segments[path]._replace(**metadata) for path in paths
            }

    def mark(self, table: Table, name: str) -> int | None:
        """Return a named watermark committed with `table`, such as its load progress."""
        return self._marks.get(table.name, {}).get(name)

    def last_id(self, table: Table) -> int:
        """Return the highest ID that `table` has ever contained, with a minimum of 0."""
        if (watermark := self.mark(table, "last_id")) is not None:
            return watermark
        return max(
            [
                0,
                *(
                    segment.top_id or 0
                    for segment in self.counted_pieces(table).values()
                ),
            ]
        )

    # Writing

    def stage_append(
        self, table: Table, df: DataFrame, folders: int = 1
    ) -> StagedChange:
        """Stage an append of `df`, conformed to the table schema. Extra columns are dropped.

        With multiple `folders`, rows are hash-partitioned by run_id. Monthly tables are always partitioned by month.
        """
        conformed_df = _conform_to_schema(table, df)
        if not table.monthly_by and (folders == 1 or "run_id" not in table.columns):
            metrics = {"top_id": F.max(table.id_column)} if table.id_column else {}
            sorted_df = (
                conformed_df.sortWithinPartitions(table.sorted_by)
                if table.sorted_by
                else conformed_df
            )
            path = self._new_path(table)
            segment = Segment(**write_observed(sorted_df, path, **metrics))
            return StagedChange(table, {path: segment} if segment.rows else {})

        partition_key = (
            _month_number(table)
            if table.monthly_by
            else pmod(xxhash64(lower("run_id")), lit(folders))
        )
        return StagedChange(
            table,
            dict(
                self._write_folders(
                    table, conformed_df.withColumn("folder", partition_key)
                ).values()
            ),
        )

    def stage_batches(self, table: Table, df: DataFrame) -> Mapping[int, StagedChange]:
        """Stage one append per `batch_no` in `df` using a single write. An empty batch maps to a no-op change."""
        batches_df = _conform_to_schema(
            table, df, df.schema["batch_no"]
        ).withColumnRenamed("batch_no", "folder")
        partitions = self._write_folders(table, batches_df)
        changes = {
            batch_no: StagedChange(table, {path: segment})
            for batch_no, (path, segment) in partitions.items()
        }
        return defaultdict(lambda: StagedChange(table, {}), changes)

    def _new_path(self, table: Table) -> str:
        return f"{self.root}/{table.name}/{uuid4().hex}"

    def _write_folders(
        self, table: Table, df: DataFrame
    ) -> dict[int, tuple[str, Segment]]:
        path = self._new_path(table)
        sort_cols = [table.sorted_by] if table.sorted_by else []
        # Rebalance to write few files per partition and split partitions that are too large for one task.
        rebalanced_df = df.hint("rebalance", "folder").sortWithinPartitions(
            "folder", *sort_cols
        )
        rebalanced_df.write.partitionBy("folder").parquet(path)
        stats_df = (
            self.spark.read.schema(rebalanced_df.schema)
            .parquet(path)
            .groupBy("folder")
            .agg(*_write_metrics(table))
        )
        return {
            partition: (f"{path}/folder={partition}", Segment(*stats))
            for partition, *stats in stats_df.collect()
        }

    def stage_replace(
        self,
        table: Table,
        df: DataFrame,
        paths: Collection[str] | None = None,
        folders: int = 1,
    ) -> StagedChange:
        """Stage `df` to replace the segments at `paths`, or the whole table by default."""
        paths = frozenset(self.pieces(table) if paths is None else paths)
        if "run_id" in table.columns:
            folders = max(
                folders,
                math.ceil(
                    estimate_size_bytes(self.read_pieces(table, paths)) / FOLDER_BYTES
                ),
            )
        return replace(self.stage_append(table, df, folders), replaces=paths)

    def stage_upsert(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> StagedChange:
        """Stage an upsert that deletes existing rows matching `replacing` on `keys`, then inserts `df`.

        `replacing` defaults to `df`. Only segments that contain a matching key are rewritten. A small table is
        rewritten in full, which also keeps its file count low.
        """
        paths = list(self.pieces(table))
        if not paths:
            return self.stage_append(table, df)
        delete_keys_df = with_join_hint(
            (df if replacing is None else replacing).select(*keys).distinct()
        )
        if estimate_size_bytes(existing_df := self.read(table)) > SMALL_TABLE_BYTES:
            matched_df = (
                existing_df.select(*keys, segment_name_column(table))
                .distinct()
                .join(delete_keys_df, list(keys), "left_semi")
            )
            affected_segments = {
                row.piece for row in matched_df.select("piece").distinct().collect()
            }
            paths = [
                path for path in paths if segment_name(table, path) in affected_segments
            ]
        retained_df = self.read_pieces(table, paths).join(
            delete_keys_df, list(keys), "left_anti"
        )
        return self.stage_replace(
            table, retained_df.unionByName(df.select(*table.columns)), paths
        )

    def commit(self, *changes: StagedChange, marks: Watermarks | None = None) -> None:
        """Atomically commit the staged changes and the watermarks in `marks`."""
        with self._lock:
            updates = dict(marks or {})
            for change in changes:
                if change.table.id_column:
                    max_ids = [
                        segment.top_id or 0 for segment in change.pieces.values()
                    ]
                    previous_max_id = updates.get(
                        (change.table, "last_id")
                    ) or self.last_id(change.table)
                    updates[change.table, "last_id"] = max([previous_max_id, *max_ids])
            new_watermarks = {
                name: dict(values) for name, values in self._marks.items()
            }
            for (table, name), value in updates.items():
                new_watermarks.setdefault(table.name, {})[name] = value

            manifest = {
                "root": self.root,
                "pieces": self._pieces_after(changes),
                "marks": new_watermarks,
            }
            try:
                self._folders.create_text(
                    COMMIT_FILE.format(self.version + 1), json.dumps(manifest)
                )
            except FileExistsError as exc:
                raise ConcurrentLoadError(
                    f"{self.root} has changed since it was opened"
                ) from exc
            self.version, self._pieces, self._marks = (
                self.version + 1,
                manifest["pieces"],
                new_watermarks,
            )

    # Maintenance

    def compact(
        self,
        tables: Iterable[Table] = ALL_TABLES,
        most_small_pieces: int = MAX_SMALL_SEGMENTS,
    ) -> None:
        """Compact the small segments left by frequent loads in tables that have too many. The data is unchanged."""
        for table in tables:
            small_paths = [
                path
                for path, segment in self.pieces(table).items()
                if 0 < (segment.rows or 0) < SMALL_SEGMENT_ROWS
            ]
            if len(small_paths) > most_small_pieces and not table.monthly_by:
                df = self.read_pieces(table, small_paths)
                compacted_df = df.coalesce(
                    math.ceil(estimate_size_bytes(df) / MERGED_FILE_BYTES)
                )
                self.commit(self.stage_replace(table, compacted_df, small_paths))

    def superseded_folders(self) -> list[str]:
        """List directories that no table references. They can be deleted when no load, reader or sandbox needs them."""
        unreferenced = []
        for table in ALL_TABLES:
            table_dir = f"{self.root}/{table.name}/"
            paths = (
                path
                for data_path, segment in self.pieces(table).items()
                for path in (data_path, segment.index or data_path)
            )
            referenced = {
                path.removeprefix(table_dir).partition("/")[0] for path in paths
            }
            unreferenced += [
                table_dir + name
                for name in self._folders.names(table.name)
                if name not in referenced
            ]
        return unreferenced

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so the commit log need not be listed."""

        def is_missing(version: int) -> bool:
            return not self._folders.exists(COMMIT_FILE.format(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _pieces_after(
        self, changes: Iterable[StagedChange]
    ) -> dict[str, dict[str, Segment]]:
        segments_by_table = dict(self._pieces)
        for change in changes:
            existing = segments_by_table.get(change.table.name, {})
            retained = {
                path: segment
                for path, segment in existing.items()
                if path not in change.replaces
            }
            segments_by_table[change.table.name] = {**retained, **change.pieces}
        return segments_by_table


def _conform_to_schema(
    table: Table, df: DataFrame, *extra_fields: StructField
) -> DataFrame:
    if missing_cols := table.columns.keys() - df.columns:
        raise ValueError(
            f"rows for {table.name} lack {', '.join(sorted(missing_cols))}"
        )
    return df.to(StructType([*table.schema, *extra_fields]))


def _write_metrics(table: Table) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        *([F.max(table.id_column).alias("top_id")] if table.id_column else []),
    ]


def _month_number(table: Table) -> Column:
    return zeroifnull(month_key(table.monthly_by))
