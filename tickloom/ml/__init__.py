"""Spark ML models trained on the feature fact table."""
