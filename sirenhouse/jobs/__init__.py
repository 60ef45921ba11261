"""Sandboxed loads, repairs and recovery drills.

Each job takes (spark, location), where `location` is a warehouse or an export. It runs the production code in
`sirenhouse.plans` on a shallow clone that shares the source's data files, and returns results from the clone's
tables. The source is never modified, so a job can preview a load before it runs against the source.
"""
