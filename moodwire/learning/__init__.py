"""Spark ML models trained on the classified table."""
