"""Ingest extracts into the landing layer and profile it before a load."""
