"""Ingestion of incoming order files into the raw layer."""
