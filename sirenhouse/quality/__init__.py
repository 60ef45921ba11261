"""Data quality checks for landing files, raw rows, stored tables and duplicate records.

Each query is read-only and takes (spark, location), where `location` is a warehouse or an export.
"""
