"""Queries that audit the parsers and the stored tables."""
