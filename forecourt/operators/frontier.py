"""The URL frontier: all URLs known to the crawl and their fetch status.

URLs are compared as exact strings. A URL keeps the label from its first registration, and ``fetched``
never reverts to false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.cache import with_cache_key
from forecourt.operators.merge import keep_earliest, find_new_rows
from forecourt.operators.skew import salted_join
from forecourt.operators.windows import (
    apply_blockwise_window,
    running_sum,
    with_range_blocks,
)

BATCH_SIZE = 1000


def find_new_urls(frontier: DataFrame, discovered_urls: DataFrame) -> DataFrame:
    """Return discovered URLs missing from the frontier, as unfetched rows with their earliest ``batch_seq``."""
    candidates = discovered_urls.selectExpr(
        "url", "discovered", "false AS fetched", "batch_seq"
    )
    return find_new_rows(frontier, candidates, ["url"], ["batch_seq"])


def registration_report(
    discovered_urls: DataFrame, added_urls: DataFrame, initial_url_count: int
) -> DataFrame:
    """Report input rows, distinct URLs, added URLs and the resulting frontier size for each batch."""
    input_counts = discovered_urls.groupBy("batch_seq").agg(
        F.expr("count(*) AS offered"), F.expr("count(DISTINCT url) AS distinct_urls")
    )
    added_counts = added_urls.groupBy("batch_seq").agg(F.expr("count(*) AS added"))
    batches = with_range_blocks(
        input_counts.join(added_counts, "batch_seq", "left").fillna({"added": 0}),
        "batch_seq",
    )
    return apply_blockwise_window(
        batches, [], ["batch_seq"], added_so_far=running_sum("added")
    ).selectExpr(
        "batch_seq",
        "offered",
        "distinct_urls",
        "added",
        f"added_so_far + {initial_url_count} AS urls_known",
    )


def find_newly_fetched(frontier: DataFrame, fetched_keys: DataFrame) -> DataFrame:
    """Return pending rows that match ``fetched_keys``, marked as fetched. Unknown keys are ignored.

    ``fetched_keys`` has one column, ``url`` or ``cache_key``, and may contain duplicates.
    """
    pending = with_cache_key(frontier.filter("NOT fetched"))
    return pending.join(
        fetched_keys.distinct(), fetched_keys.columns, "left_semi"
    ).selectExpr("url", "discovered", "true AS fetched")


def mark_fetched(frontier: DataFrame, fetched_keys: DataFrame) -> DataFrame:
    """Return the full frontier with ``fetched`` set for ``fetched_keys``; see :func:`find_newly_fetched`."""
    fetched_flags = fetched_keys.distinct().selectExpr("*", "true AS is_at_hand")
    joined = with_cache_key(frontier).join(fetched_flags, fetched_keys.columns, "left")
    return joined.withColumn(
        "fetched", F.expr("fetched OR is_at_hand IS NOT NULL")
    ).select(frontier.columns)


def pending_urls(frontier: DataFrame, limit: int = BATCH_SIZE) -> DataFrame:
    """Return the next ``limit`` unfetched URLs with their ``position``, in deterministic order."""
    batch = frontier.filter("NOT fetched").orderBy("discovered", "url").limit(limit)
    return batch.selectExpr(
        "url", "discovered", "row_number() OVER (ORDER BY discovered, url) AS position"
    )


def discover_detail_urls(frontier: DataFrame, cards: DataFrame) -> DataFrame:
    """Return new ad URLs linked from cards, labelled with the ``page_url`` of their first card."""
    links = (
        cards.filter("url <> ''")
        .selectExpr(
            "url",
            "page_url AS discovered",
            "false AS fetched",
            "listing_id",
            "visit_seq",
            "item_pos",
        )
        .distinct()
    )
    earliest_links = keep_earliest(
        links, ["url"], ["visit_seq", "item_pos"], count_as="n_cards"
    )
    return earliest_links.join(frontier, "url", "left_anti").drop(
        "visit_seq", "item_pos"
    )


def reconcile_with_cache(frontier: DataFrame, cache: DataFrame) -> DataFrame:
    """Find frontier/cache mismatches: missing pages, stale pending flags and cached pages of unknown URLs."""
    problem_expr = """CASE
        WHEN url IS NULL THEN 'unknown_url'
        WHEN fetched AND saved_at IS NULL THEN 'fetched_not_cached'
        WHEN NOT fetched AND saved_at IS NOT NULL THEN 'cached_not_fetched' END"""
    return (
        with_cache_key(frontier)
        .join(cache, "cache_key", "full")
        .selectExpr("cache_key", "url", f"{problem_expr} AS problem", "saved_at")
        .filter("problem IS NOT NULL")
    )


def detail_backlog(
    search_listings: DataFrame,
    listings: DataFrame,
    frontier: DataFrame,
    cache: DataFrame,
) -> DataFrame:
    """Return listings seen only on search cards, with the crawl ``state`` of their detail URL."""
    backlog = with_cache_key(
        search_listings.select("listing_id", "url").join(
            listings, "listing_id", "left_anti"
        )
    )
    # Both tables have one row per key, so joining them first leaves only one join that shared URLs can skew.
    url_status = (
        with_cache_key(frontier)
        .selectExpr("cache_key", "url AS known_url", "fetched")
        .join(cache.selectExpr("cache_key", "true AS is_cached"), "cache_key", "full")
    )
    state_expr = """CASE
        WHEN url = '' THEN 'no_url'
        WHEN is_cached THEN 'cached'
        WHEN NOT url <=> known_url THEN 'unregistered'
        WHEN NOT fetched THEN 'pending'
        ELSE 'lost' END"""
    joined = salted_join(backlog, url_status, ["cache_key"], ["listing_id"])
    return joined.selectExpr("listing_id", "url", f"{state_expr} AS state")
