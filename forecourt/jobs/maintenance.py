"""Store maintenance jobs. Run them only when the store has no concurrent writers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from forecourt.jobs.outcome import JobResult, report_job_result
from forecourt.jobs.summaries import DAILY_SKETCHES, SKETCHED_VISITS
from forecourt.sources.schemas import LISTINGS, PAGE_CACHE, SEARCH_LISTINGS, SEEN_URLS
from forecourt.sources.store import Store
from forecourt.streaming import frontier, ingest, monitoring

# Tables that gain a directory with every batch load or micro-batch.
GROWING_TABLES = (
    LISTINGS,
    SEARCH_LISTINGS,
    SEEN_URLS,
    PAGE_CACHE,
    DAILY_SKETCHES,
    SKETCHED_VISITS,
    ingest.LISTING_SOURCES,
    ingest.CACHE_LOG,
    frontier.STREAMED_URLS,
    frontier.DOWNLOAD_TIMES,
    frontier.DISCOVERY_LATENCY,
    monitoring.FETCH_HEALTH,
    monitoring.PRICE_DROPS,
    monitoring.KNOWN_PRICES,
    monitoring.PAGE_ESTIMATES,
)


def compact_tables(spark: SparkSession, store_dir: str) -> JobResult:
    """Compact data from batch and streaming writes into key buckets to keep lookups, merges and scans efficient."""
    store = Store(spark, store_dir)
    merged_counts = {table.name: store.compact(table) for table in GROWING_TABLES}
    return report_job_result("folders merged", store.read(LISTINGS), **merged_counts)
