"""Jobs that populate the ``page_cache`` table. They read downloads from ``responses`` and make no HTTP requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.outcome import JobResult, open_store, report_job_result
from forecourt.operators.cache import (
    new_cache_entries,
    resolve_page_sources,
    with_cache_key,
)
from forecourt.sources.files import (
    FILE_KEY,
    PAGE_SUFFIX,
    list_pages,
    read_pages,
    read_seed_urls,
)
from forecourt.sources.schemas import PAGE_CACHE, RESPONSES
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store
from forecourt.sources.tables import read_table

# Approximate ratio of raw HTML file size to Parquet size.
_COMPRESSION_RATIO = 4


def update_page_cache(spark: SparkSession, input_dir: str, store_dir: str) -> JobResult:
    """Cache the first successful download of every URL that is not cached yet."""
    store = open_store(spark, input_dir, store_dir, RESPONSES, PAGE_CACHE)
    existing_entries = store.read(PAGE_CACHE)
    new_entries = cache_downloads(store, read_table(spark, input_dir, RESPONSES))
    cache = existing_entries.selectExpr("*", "false AS added").union(
        new_entries.selectExpr("*", "true")
    )
    return report_job_result(
        "cache updated",
        cache,
        cache.selectExpr("count_if(added) AS added", "count(*) AS cached_pages"),
    )


def fetch_url_lists(
    spark: SparkSession, list_dir: str, input_dir: str, store_dir: str
) -> JobResult:
    """Resolve the URLs in a directory of seed lists from the cache or responses, and cache new downloads."""
    store = open_store(spark, input_dir, store_dir, RESPONSES, PAGE_CACHE)
    requests = materialize(with_cache_key(read_seed_urls(spark, list_dir)))
    cached_pages = store.read(PAGE_CACHE, matching=requests.select("cache_key"))
    downloaded_pages = cache_downloads(
        store, read_table(spark, input_dir, RESPONSES), requests
    )
    return report_job_result(
        "start lists served",
        resolve_page_sources(requests, cached_pages, downloaded_pages),
        requests.selectExpr("count(*) AS urls_loaded"),
        downloaded_pages.selectExpr("count(*) AS pages_cached"),
    )


def compact_page_folder(
    spark: SparkSession, page_dir: str, store_dir: str, start_from: str | None = None
) -> JobResult:
    """Compact a directory of small ``<cache_key>.html`` files into ``page_cache`` for use by crawls and lookups.

    Existing cache entries are identified by file name and left unchanged, so the load opens only new files.
    Each is written by the task that reads it. The result contains all of the directory's pages with their HTML.
    """
    store = Store(spark, store_dir, start_from)
    all_pages = list_pages(spark, page_dir)
    new_pages = all_pages.only(
        materialize(
            store.missing(PAGE_CACHE, all_pages.files.selectExpr("*", FILE_KEY))
        )
    )
    entries = read_pages(new_pages).selectExpr(
        "cache_key", "current_timestamp() AS saved_at", "html"
    )
    appended_entries = store.append(
        PAGE_CACHE, entries, n_bytes=new_pages.n_bytes // _COMPRESSION_RATIO
    )
    files = appended_entries.selectExpr(
        f"cache_key || '{PAGE_SUFFIX}' AS file_name", "cache_key", "html"
    )
    if new_pages.n_files < all_pages.n_files:
        files = files.union(
            read_pages(
                all_pages.only(
                    materialize(
                        all_pages.files.join(new_pages.files, "file_name", "anti")
                    )
                )
            )
        )
    return report_job_result(
        "page folder compacted",
        files.selectExpr("*", "bigint(length(html)) AS n_chars"),
        added=new_pages.n_files,
    )


def cache_downloads(
    store: Store, responses: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Cache the first successful response for each uncached URL.

    If given, ``requests`` must be materialized and limits the update to its cache keys.
    """
    requested_keys = None if requests is None else requests.select("cache_key")
    return store.append(
        PAGE_CACHE,
        new_cache_entries(partial(store.read, PAGE_CACHE), responses, requested_keys),
    )
