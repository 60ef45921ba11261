"""Test that query results are unchanged when shuffle output and cached blocks are lost during execution."""

import threading
from contextlib import contextmanager

import pytest

from sirenhouse.catalog import QUERIES
from sirenhouse.plain_sql import UNSPECIFIED_COLUMNS, plain_sql
from tests.comparing import assert_matches_sql

# Together, these queries cover line numbering, all kinds of ID and key generation, salted joins and iteration.
QUERY_NAMES = [
    "bronze_load",
    "warehouse_load",
    "silver_batch_catch_up",
    "gold_load",
    "encounter_version_clusters",
]


@contextmanager
def losing_executors(spark, every_secs):
    """Simulate executor loss by periodically dropping all shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    stop_event = threading.Event()
    block_manager = jsc.sc().env().blockManager()

    def simulate_executor_loss():
        while not stop_event.wait(every_secs):
            jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
                block_manager.executorId()
            )
            for rdd_id in jsc.getPersistentRDDs():
                block_manager.master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERY_NAMES)
def test_recomputation_after_executor_loss_gives_same_result(
    spark, rough_export, no_broadcasts, configure, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    with losing_executors(spark, every_secs=2):
        result_df = QUERIES[name](spark, rough_export)
    assert_matches_sql(
        result_df, rough_export, plain_sql(name), UNSPECIFIED_COLUMNS.get(name, ())
    )
