"""Ingestion jobs for data pushed by or fetched from publishers."""
