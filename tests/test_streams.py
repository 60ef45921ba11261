"""Tests for stream restarts, micro-batch replays and bounded state size."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import COUNTY, read_star
from sirenhouse.streaming import streams
from sirenhouse.streaming.replays import stream_recent_dedupe
from sirenhouse.tables import (
    CLEAN,
    FACT,
    HOURLY_REJECTS,
    LIVE_TOTALS,
    RAW,
    REJECT,
    Table,
)
from tests.building import (
    LOAD_TIME,
    make_arrow_table,
    clean_row,
    raw_row,
    read_rows,
    record_hash,
    collect_sorted,
    write_export,
)


class CrashingWarehouse(Warehouse):
    """Warehouse that fails once after committing to a given table, so Spark replays the committed micro-batch."""

    crash_after = None

    def commit(self, *changes, **kwargs):
        super().commit(*changes, **kwargs)
        if any(change.table == self.crash_after for change in changes):
            self.crash_after = None
            raise RuntimeError("crashed after the commit")


class FileStreamHarness:
    """Writes rows to a source directory and streams from it, reusing one checkpoint across runs."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.checkpoint = str(base_dir / "checkpoint")
        self.warehouse = CrashingWarehouse(spark, str(base_dir / "warehouse"))
        self.inbox.mkdir()

    def arrive(self, table: Table, *rows: dict):
        pq.write_table(
            make_arrow_table(table, rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        return self.spark.readStream.schema(table.schema).parquet(str(self.inbox))

    def run(self, writer):
        query = (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    def run_with_replay(self, writer, crash_after: Table):
        self.warehouse.crash_after = crash_after
        with pytest.raises(StreamingQueryException, match="crashed after the commit"):
            self.run(writer)
        self.run(writer)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def test_silver_batch_replay_is_idempotent(feed):
    feed.run(streams.silver_writer(feed.warehouse, feed.arrive(RAW, raw_row(1))))
    late_duplicate = raw_row(2, load_utc=LOAD_TIME + timedelta(days=900))
    raw_stream = feed.arrive(
        RAW,
        late_duplicate,
        raw_row(3, incident_dt="1/1/1990"),
        raw_row(4, injury_flg="maybe"),
    )
    feed.run_with_replay(streams.silver_writer(feed.warehouse, raw_stream), CLEAN)

    assert collect_sorted(feed.warehouse.read(CLEAN), "bronze_id") == [(1,), (3,)]
    assert collect_sorted(feed.warehouse.read(REJECT), "bronze_id", "error_type") == [
        (4, "INVALID_INJURY_FLG")
    ]


def test_surrogate_keys_are_stable_across_batches_and_replays(feed):
    feed.run(streams.gold_writer(feed.warehouse, feed.arrive(CLEAN, clean_row(7))))
    members_before = collect_sorted(COUNTY.members(feed.warehouse))
    clean_stream = feed.arrive(
        CLEAN, clean_row(2), clean_row(3, incident_county="Birch")
    )
    feed.run_with_replay(streams.gold_writer(feed.warehouse, clean_stream), FACT)

    facts_df = read_star(feed.warehouse, "incident_county")
    assert collect_sorted(facts_df, "encounter_key", "incident_county") == [
        (1, "Alder"),
        (2, "Alder"),
        (3, "Birch"),
    ]
    assert (
        collect_sorted(COUNTY.members(feed.warehouse).filter(col("value_1") != "Birch"))
        == members_before
    )


def test_late_rows_update_daily_totals_after_far_future_event_time(feed):
    far_future_row = clean_row(2, incident_dttm=datetime(2099, 12, 31))
    feed.run(
        streams.daily_totals_writer(
            feed.warehouse, feed.arrive(CLEAN, clean_row(1), far_future_row)
        )
    )
    late_stream = feed.arrive(CLEAN, clean_row(3, injury_flg="Y"))
    feed.run_with_replay(
        streams.daily_totals_writer(feed.warehouse, late_stream), LIVE_TOTALS
    )

    totals = collect_sorted(
        feed.warehouse.read(LIVE_TOTALS),
        "incident_date",
        "total_incidents",
        "injury_yes",
    )
    assert totals == [(date(2025, 3, 1), 2, 1), (date(2099, 12, 31), 1, 0)]


def test_alert_clears_when_hourly_reject_rate_drops_to_five_percent(feed):
    first_batch = [raw_row(1, incident_county=None), *map(raw_row, range(2, 20))]
    feed.run(
        streams.reject_monitor_writer(feed.warehouse, feed.arrive(RAW, *first_batch))
    )
    assert collect_sorted(
        feed.warehouse.read(HOURLY_REJECTS), "rows_in", "missing_county", "alert"
    ) == [(19, 1, True)]

    feed.run_with_replay(
        streams.reject_monitor_writer(feed.warehouse, feed.arrive(RAW, raw_row(20))),
        HOURLY_REJECTS,
    )
    assert collect_sorted(
        feed.warehouse.read(HOURLY_REJECTS), "rows_in", "missing_county", "alert"
    ) == [(20, 1, False)]


def test_dedupe_state_is_retained_for_a_week_then_evicted(spark, feed, tmp_path):
    output_path = str(tmp_path / "passed")
    state_row_counts = []
    batches = [(0, "Alder"), (6, "Alder"), (60, "Birch"), (120, "Alder")]
    for day, county in batches:
        raw_stream = feed.arrive(
            RAW,
            raw_row(
                day, incident_county=county, load_utc=LOAD_TIME + timedelta(days=day)
            ),
        )
        query = feed.run(
            streams.drop_recent_duplicates(raw_stream)
            .writeStream.format("parquet")
            .option("path", output_path)
        )
        state_row_counts.append(
            max(state.numRowsTotal for state in query.lastProgress.stateOperators)
        )

    assert collect_sorted(spark.read.parquet(output_path), "bronze_id") == [
        (0,),
        (60,),
        (120,),
    ]
    assert state_row_counts[-1] == 1


def test_dedupe_emits_every_record_but_at_most_once_per_week(spark, rough_export):
    eligible_times_by_hash = defaultdict(list)
    for row in sorted(read_rows(rough_export, RAW), key=lambda row: row["load_utc"]):
        load_times = eligible_times_by_hash[record_hash(row)]
        if not load_times or row["load_utc"] - load_times[-1] >= timedelta(days=7):
            load_times.append(row["load_utc"])

    emitted_counts = dict(stream_recent_dedupe(spark, rough_export).collect())
    assert emitted_counts.keys() == eligible_times_by_hash.keys()
    assert all(
        1 <= emitted_counts[row_hash] <= len(load_times)
        for row_hash, load_times in eligible_times_by_hash.items()
    )


def test_dedupe_emits_no_rows_for_empty_input(spark, tmp_path):
    assert stream_recent_dedupe(spark, write_export(tmp_path)).isEmpty()
