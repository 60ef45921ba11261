"""Data sources and sinks: landing files and the Parquet warehouse."""
