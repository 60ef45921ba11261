"""Analytical reports over the star schema and the clean table.

Each query takes (spark, location), where `location` is a warehouse or an export. Facts with no matching
dimension member are reported under UNKNOWN rather than dropped.
"""
