"""Queries for page ingestion, table statistics and exports."""
