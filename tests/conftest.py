from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sirenhouse.operators.sizes import BROADCAST_LIMIT_SETTING
from sirenhouse.session import build_session, using_settings
from sirenhouse.sources.warehouse import Warehouse
from tests.building import make_dirty_export


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # Allow extra stage retries, since one test repeatedly loses shuffle output.
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.driver.memory": "2g",
        # Thousands of tiny jobs run faster without the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_export(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest sample, with nulls, duplicates, extreme values and skew (one record fills a third of the rows)."""
    return make_dirty_export(samples / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse whose path requires URL encoding."""
    return Warehouse(spark, str(tmp_path / "ware house+1"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a session setting for the rest of the test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            using_settings(spark, {name: str(value)})
        )


@pytest.fixture
def no_broadcasts(configure: Callable[[str, object], None]) -> None:
    """Disable broadcast joins to exercise the code paths used for large tables."""
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
