"""Page cache operators. The cache stores one page per URL, and entries are never evicted or refreshed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.bloom import bloom_semi_join
from forecourt.operators.skew import salted_join
from forecourt.sources.buckets import KeyLookup
from forecourt.sources.schemas import PAGE_CACHE
from forecourt.sources.scratch import materialize

# A download is successful if it has a 2xx status and a body, even an empty one or an access-blocked page.
_IS_2XX = "status BETWEEN 200 AND 299"
IS_SUCCESS = f"{_IS_2XX} AND html IS NOT NULL"

# Either the full cache or a function that looks up entries for a DataFrame of keys and can avoid a full scan.
Cache = DataFrame | Callable[[DataFrame], DataFrame]


def with_cache_key(df: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``cache_key``: the first 16 hex digits of the SHA-256 of the URL, without normalisation."""
    return df.selectExpr("*", f"left(sha2({url_column}, 256), 16) AS cache_key")


def successful_downloads(responses: DataFrame) -> DataFrame:
    """Convert successful responses to cache entries, keeping ``url`` and ``response_seq``."""
    successes = responses.filter(IS_SUCCESS).selectExpr(
        "response_seq", "url", "fetched_at AS saved_at", "html"
    )
    return with_cache_key(successes)


def new_cache_entries(
    cache: Cache, responses: DataFrame, requested_keys: DataFrame | None = None
) -> DataFrame:
    """Return :func:`first_downloads` projected to the page cache schema."""
    return first_downloads(cache, responses, requested_keys).selectExpr(
        *PAGE_CACHE.columns
    )


def first_downloads(
    cache: Cache, responses: DataFrame, requested_keys: DataFrame | None = None
) -> DataFrame:
    """Return the first successful download of each uncached URL, limited to ``requested_keys`` if given.

    Failed downloads remain cache misses. Responses are selected by ``cache_key`` and ``response_seq``, and
    the rest are filtered out in the scan stage. Bodies are shuffled only to deduplicate selected responses
    that were delivered more than once.
    """
    keyed = with_cache_key(responses.filter(_IS_2XX))
    join_keys = ["cache_key", "response_seq"]
    delivery_counts = successful_downloads(responses).groupBy(*join_keys).count()
    earliest = delivery_counts.groupBy("cache_key").agg(
        F.expr("min(struct(response_seq, count)) AS first")
    )
    earliest = (
        earliest
        if requested_keys is None
        else earliest.join(requested_keys, "cache_key", "left_semi")
    )
    cached = _lookup_entries(
        cache, keyed.select("cache_key") if requested_keys is None else requested_keys
    )
    selected = materialize(
        earliest.join(cached, "cache_key", "left_anti").select("cache_key", "first.*")
    )

    unique, duplicated = (
        selected.filter(condition).select(*join_keys)
        for condition in ("count = 1", "count > 1")
    )
    downloads = successful_downloads(bloom_semi_join(keyed, unique))
    if duplicated.isEmpty():
        return downloads
    return downloads.union(
        successful_downloads(bloom_semi_join(keyed, duplicated)).dropDuplicates(
            ["cache_key"]
        )
    )


def lookup_cached_pages(requests: DataFrame, cache: Cache) -> DataFrame:
    """Look up each request by ``url`` and add ``cache_key``, ``hit``, ``n_chars`` and ``html``.

    Unrequested pages are either not read or are filtered out in the scan stage.
    """
    keyed = materialize(with_cache_key(requests))
    pages = _lookup_entries(cache, keyed.select("cache_key")).select(
        "cache_key", "html"
    )
    return salted_join(
        keyed, pages, ["cache_key"], requests.columns, bulky="html"
    ).selectExpr(
        *requests.columns,
        "cache_key",
        "html IS NOT NULL AS hit",
        "coalesce(length(html), 0L) AS n_chars",
        "html",
    )


def resolve_page_sources(
    requests: DataFrame, cache: DataFrame, downloaded: DataFrame
) -> DataFrame:
    """Add ``source`` (cache, download or failed) and ``n_chars`` to each request, joining on ``cache_key``.

    ``downloaded`` holds entries that are not in ``cache``. Page lengths are computed before the join.
    """
    sizes = cache.selectExpr(
        "cache_key", "'cache' AS source", "length(html) AS n_chars"
    ).union(downloaded.selectExpr("cache_key", "'download'", "length(html)"))
    return salted_join(requests, sizes, ["cache_key"], requests.columns).selectExpr(
        *requests.columns,
        "coalesce(source, 'failed') AS source",
        "coalesce(n_chars, 0L) AS n_chars",
    )


def retry_queue(responses: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the failure history of each uncached URL that has no successful download."""
    attempts = responses.selectExpr(
        "* EXCEPT (html)", f"coalesce({IS_SUCCESS}, false) AS succeeded"
    ).distinct()
    history = attempts.groupBy("url").agg(
        F.expr("count(*) AS attempts"),
        F.expr("count_if(status IS NULL) AS transport_errors"),
        F.expr("min(fetched_at) AS first_tried_at"),
        F.expr("max(fetched_at) AS last_tried_at"),
        F.expr("max_by(status, struct(fetched_at, response_seq)) AS last_status"),
        F.expr("bool_or(succeeded) AS succeeded"),
    )
    failed_urls = with_cache_key(history.filter("NOT succeeded"))
    return failed_urls.join(cache, "cache_key", "left_anti").drop(
        "cache_key", "succeeded"
    )


def _lookup_entries(cache: Cache, keys: DataFrame) -> DataFrame:
    return (
        cache(keys) if callable(cache) else KeyLookup(PAGE_CACHE, keys).matches(cache)
    )
