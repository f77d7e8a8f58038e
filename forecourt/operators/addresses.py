"""Resolve the URLs of listings loaded from page files, whose names contain only a hash of the URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.literals import text_literal
from forecourt.operators.bloom import bloom_prefilter
from forecourt.operators.cache import with_cache_key
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import materialize

_PAGE_FILE_PATTERN = text_literal(r"(?:\A|[/\\])([0-9a-f]{16})\.html\z")


def with_file_cache_key(listings: DataFrame) -> DataFrame:
    """Add a ``cache_key`` column: the file stem if ``url`` is a page file path, otherwise null."""
    key_expr = f"nullif(regexp_extract(url, {_PAGE_FILE_PATTERN}, 1), '')"
    return listings.selectExpr(
        "*", f"IF(contains(url, '://'), NULL, {key_expr}) AS cache_key"
    )


def resolve_listing_urls(
    file_listings: DataFrame, known_urls: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return ``(listing_id, url, cache_key, source)`` for materialized listings with a page file ``cache_key``.

    ``source`` is ``key`` if a URL in ``known_urls`` hashes to the cache key (the minimum is used if several
    do), or else ``card`` if the listing's row in ``cards`` has a URL. Otherwise it is ``unknown`` and
    ``url`` keeps the file path.
    """
    candidate_urls = bloom_prefilter(
        with_cache_key(known_urls.filter("url <> ''")),
        file_listings.select("cache_key"),
    )
    urls_by_key = materialize(
        candidate_urls.groupBy("cache_key").agg(F.expr("min(url) AS key_url"))
    )
    card_urls = cards.filter("url <> ''").selectExpr("listing_id", "url AS card_url")
    source_expr = "CASE WHEN key_url IS NOT NULL THEN 'key' WHEN card_url IS NOT NULL THEN 'card' ELSE 'unknown' END"
    return (
        salted_join(file_listings, urls_by_key, ["cache_key"], ["listing_id"])
        .join(card_urls, "listing_id", "left")
        .selectExpr(
            "listing_id",
            "coalesce(key_url, card_url, url) AS url",
            "cache_key",
            f"{source_expr} AS source",
        )
    )
