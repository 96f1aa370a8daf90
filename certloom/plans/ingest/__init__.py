"""Ingest long-format records from grids, CSV files and JSON documents, and write them to storage."""
