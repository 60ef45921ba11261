"""Structured Streaming queries for the loads and live metrics, using checkpoints instead of the load bookmark."""
