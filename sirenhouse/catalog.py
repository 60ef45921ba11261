"""Registry of built-in queries: every public function in the listed modules that takes (spark, location)."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from sirenhouse.jobs import (
    chained_loads,
    dimension_loads,
    drills,
    file_loads,
    gold_loads,
    repairs,
    silver_loads,
    upkeep,
)
from sirenhouse.models import drift, encounters, forecast, symptoms
from sirenhouse.monitoring import reconciliation, runs
from sirenhouse.quality import duplicates, integrity, landed_files, parity, raw_rows
from sirenhouse.reports import clinical, estimates, export, response_times, volumes
from sirenhouse.streaming import replays

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
    }


QUERY_GROUPS = {
    "reports": _discover_queries(volumes, response_times, clinical, estimates, export),
    "quality checks": _discover_queries(
        landed_files, raw_rows, integrity, duplicates, parity
    ),
    "monitoring": _discover_queries(runs, reconciliation),
    "models": _discover_queries(encounters, forecast, drift, symptoms),
    "rehearsed loads": _discover_queries(
        file_loads, silver_loads, gold_loads, dimension_loads, chained_loads
    ),
    "rehearsed repairs and recoveries": _discover_queries(repairs, drills),
    "rehearsed upkeep": _discover_queries(upkeep),
    "replayed streams": _discover_queries(replays),
}
QUERIES = {
    name: query for queries in QUERY_GROUPS.values() for name, query in queries.items()
}
