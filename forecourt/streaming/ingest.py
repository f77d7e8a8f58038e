"""Streams that ingest pages into the listing tables and the page cache.

Each micro-batch is deduplicated by key. The search stream keeps its table's IDs in Spark's state
store; the others look up only the batch's keys. No stream shuffles or rewrites its target table.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.ads import identified_listings
from forecourt.operators.cache import IS_SUCCESS, first_downloads
from forecourt.operators.cards import extract_card_ids, search_listings
from forecourt.operators.merge import keep_latest
from forecourt.sources.schemas import (
    DETAIL_PAGES,
    LISTINGS,
    PAGE_CACHE,
    RESPONSES,
    SEARCH_LISTINGS,
    SEARCH_VISITS,
    Table,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import spread
from forecourt.sources.store import Store
from forecourt.sources.tables import read_table
from forecourt.streaming.first_wins import start_dedup_stream
from forecourt.streaming.runner import AVAILABLE_NOW, Pace, read_inbox_stream, start

# The source page of each streamed listing, used to check whether an incoming page is newer.
LISTING_SOURCES = Table(
    "listing_sources",
    ("listing_id",),
    "listing_id string, fetched_at timestamp, path string",
)

# The cache does not store URLs, so this log records the source of each streamed entry.
CACHE_LOG = Table(
    "cache_log",
    ("cache_key",),
    "cache_key string, url string, response_seq bigint, saved_at timestamp, n_chars bigint",
)


def stream_search_ingest(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    start_from: str | None = None,
    scraped_at: datetime | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append new listings from search pages to ``search_listings``. Pages are assumed to arrive in visit order."""
    store = Store(spark, store_dir, start_from)
    visits_df = read_inbox_stream(spark, inbox_dir, SEARCH_VISITS, pace)
    if (
        not pace.interval
    ):  # Without an interval, the current inbox size bounds every micro-batch
        visits_df = spread(
            visits_df,
            "visit_seq",
            as_large_as=read_table(spark, inbox_dir, SEARCH_VISITS),
        )
    cards_df = search_listings(visits_df, ["visit_seq"], scraped_at)
    if scraped_at is None:
        cards_df = cards_df.withColumn(
            "scraped_at", F.current_timestamp()
        )  # Micro-batch time, not query start time
    return start_dedup_stream(
        cards_df,
        extract_card_ids(visits_df),
        ["visit_seq", "item_pos"],
        store,
        SEARCH_LISTINGS,
        pace,
    )


def stream_detail_upsert(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    start_from: str | None = None,
    scraped_at: datetime | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the latest fetch of each listing into ``listings``. Detail pages may arrive out of order."""
    store = Store(spark, store_dir, start_from)

    def process_batch(pages_df: DataFrame) -> None:
        listings_df = identified_listings(spread(pages_df, "path"), scraped_at)
        latest_df = materialize(
            keep_latest(listings_df, ["listing_id"], ["fetched_at", "path"])
        )
        sources_df = store.read(
            LISTING_SOURCES, matching=latest_df.select("listing_id")
        )
        existing_df = sources_df.selectExpr(
            "listing_id", "struct(fetched_at, path) AS shown"
        )
        updates_df = latest_df.join(existing_df, "listing_id", "left").filter(
            "shown IS NULL OR shown < struct(fetched_at, path)"
        )
        # Write the sources last, so that a batch interrupted between the two writes repeats both on retry.
        store.patch(LISTINGS, updates_df.select(LISTINGS.columns))
        store.patch(LISTING_SOURCES, updates_df.select(LISTING_SOURCES.columns))

    return start(
        read_inbox_stream(spark, inbox_dir, DETAIL_PAGES, pace),
        process_batch,
        store,
        "detail_upsert",
        pace,
    )


def stream_cache_updates(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    start_from: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append successful downloads, assumed to arrive in order, to ``page_cache`` and record them in ``cache_log``."""
    store = Store(spark, store_dir, start_from)

    def process_batch(responses_df: DataFrame) -> None:
        new_entries_df = first_downloads(
            partial(store.read, PAGE_CACHE), materialize(responses_df)
        )
        log_df = materialize(
            new_entries_df.selectExpr(
                "* EXCEPT (html)", "bigint(length(html)) AS n_chars"
            )
        )
        # Write the log first: once an entry is cached, a replayed batch no longer treats it as new.
        store.append_missing(CACHE_LOG, log_df)
        store.append(PAGE_CACHE, new_entries_df.select(PAGE_CACHE.columns))

    return start(
        read_inbox_stream(spark, inbox_dir, RESPONSES, pace).filter(IS_SUCCESS),
        process_batch,
        store,
        "cache_updates",
        pace,
    )
