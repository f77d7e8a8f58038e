"""Queries that train and apply fair-price models."""
