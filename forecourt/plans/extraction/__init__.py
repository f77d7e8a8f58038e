"""Queries that parse search and ad pages."""
