"""Warehouse jobs for ingestion, mart builds and maintenance, checks, reporting and publishing."""
