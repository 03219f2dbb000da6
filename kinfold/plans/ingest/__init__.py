"""Ingestion and pre-load inspection of the legacy feeds."""
