"""Ingestion of raw JSON responses and CSV files, and replay of skipped listings."""
