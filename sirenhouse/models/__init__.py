"""Models trained on warehouse data: predictions, forecasting, drift detection and symptom standardization.

Each query is read-only and takes (spark, location), where `location` is a warehouse or an export.
"""
