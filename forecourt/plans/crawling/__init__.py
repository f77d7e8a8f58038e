"""Queries about crawl plans, the page cache and the URL frontier."""
