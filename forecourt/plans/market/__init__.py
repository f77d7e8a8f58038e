"""Queries that clean listings and compute market statistics."""
