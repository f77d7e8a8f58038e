"""Queries that track listings over time."""
