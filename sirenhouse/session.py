"""Spark session configuration tuned for the load jobs.

The library accepts any session. Its results depend neither on these settings nor on the session
time zone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark runs one listing task per landing directory, up to this limit. Task startup costs far more than the listing.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression dominates the runtime of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles a few hundred classes and reuses them in every batch; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    LISTING_TASKS_SETTING: "256",
}

# For streams with per-record state: use RocksDB to keep state on executor disks instead of the heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("sirenhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query keeps the settings it was started with."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
