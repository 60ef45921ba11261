"""Load monitoring: run status, reconciliations and lineage.

Each query is read-only and takes (spark, location), where `location` is a warehouse or an export.
"""
