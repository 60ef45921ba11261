"""Incremental PySpark warehouse loading for an ambulance-run (EMS) feed.

Landed files are ingested into a raw table (bronze), typed, validated and deduplicated (silver), and published as a
star schema with a daily summary (gold). See README.md for an overview.
"""

from sirenhouse.plans.options import LoadOptions
from sirenhouse.plans.preview import preview_load
from sirenhouse.plans.runner import load_files, run_load
from sirenhouse.session import build_session
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import read_star

__all__ = [
    "LoadOptions",
    "Warehouse",
    "build_session",
    "load_files",
    "preview_load",
    "read_star",
    "run_load",
]
__version__ = "0.3.0"
