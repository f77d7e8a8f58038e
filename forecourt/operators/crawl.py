"""Plan which search pages to visit and track crawl progress.

The reports operate on *visits*: one row per visited page with ``n_listings``, which is null if
the fetch failed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.bloom import bloom_prefilter
from forecourt.operators.cache import with_cache_key
from forecourt.operators.skew import salted_join
from forecourt.operators.windows import (
    apply_blockwise_window,
    running_sum,
    with_range_blocks,
)
from forecourt.sources.sizes import will_be_broadcast

# Default page range and sample size for saved searches, and the default sampling seed.
FIRST_PAGE = 1
LAST_PAGE = 10
SAMPLE_SIZE = 900
SAMPLE_SEED = 42

# Maximum number of pages per search that one task explodes or ranks at a time.
PAGES_PER_BLOCK = 10_000


def plan_page_visits(
    searches: DataFrame, first_page: int = FIRST_PAGE, last_page: int = LAST_PAGE
) -> DataFrame:
    """Plan visits to all pages of each search in ascending page order, with their URLs and cache keys."""
    pages = _explode_pages(searches, first_page, last_page)
    return _build_visit_plan(
        pages.selectExpr("*", "search_page - first_page + 1 AS visit_no")
    )


def sample_pages(
    searches: DataFrame, draw: int = SAMPLE_SEED, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a fixed-size sample of each search's pages, in pseudorandom visit order.

    Pages are ordered by a hash of the seed (``draw``) and the page number, so sampling is
    deterministic and a larger sample only appends visits.
    """
    # Hashes are uniformly distributed, so their leading digits split a large search into evenly sized blocks.
    n_blocks = f"((last_page - first_page) div {PAGES_PER_BLOCK} + 1)"
    hashed_pages = (
        _explode_pages(
            searches.fillna({"sample_size": sample_size}).filter("sample_size > 0"),
            FIRST_PAGE,
            LAST_PAGE,
        )
        .selectExpr("*", f"sha2(concat('{draw:d}:', search_page), 256) AS ticket")
        .selectExpr(
            "*",
            f"shiftright(bigint(conv(left(ticket, 6), 16, 10)) * {n_blocks}, 24) AS block",
        )
    )
    ranked = apply_blockwise_window(
        hashed_pages, ["search_id"], ["ticket"], visit_no=running_sum("1")
    )
    return _build_visit_plan(ranked.filter("visit_no <= sample_size"))


def page_yield(visits: DataFrame) -> DataFrame:
    """Add each visit's ``status`` (failed, empty or ok) and set ``n_listings`` to 0 for failed visits."""
    status = "CASE WHEN n_listings IS NULL THEN 'failed' WHEN n_listings = 0 THEN 'empty' ELSE 'ok' END"
    return visits.selectExpr(
        "* EXCEPT (n_listings)",
        "coalesce(n_listings, 0) AS n_listings",
        f"{status} AS status",
    )


def truncate_at_first_empty_page(
    visits: DataFrame, run_column: str, order: str
) -> DataFrame:
    """Return each run's visits up to and including its first fetched page without listings.

    A failed fetch does not end a run. ``visits`` is read several times.
    """
    cutoffs = (
        visits.filter("n_listings = 0")
        .groupBy(run_column)
        .agg(F.expr(f"min({order}) AS stop"))
    )
    return (
        salted_join(visits, cutoffs, [run_column], [order])
        .filter(f"stop IS NULL OR {order} <= stop")
        .drop("stop")
    )


def explode_listing_ids(visits: DataFrame, *keep: str) -> DataFrame:
    """Explode each visit's ``listing_ids`` into one row per card with an id."""
    return visits.selectExpr(
        *keep, "posexplode_outer(listing_ids) AS (item_pos, listing_id)"
    ).filter("listing_id <> ''")


def with_crawl_progress(
    visits: DataFrame,
    cards: DataFrame,
    stored: DataFrame,
    run_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add running totals to ``visits``. ``cards`` must have ``listing_id`` and the ``order_by`` columns.

    ``run_visits`` and ``seen`` are cumulative visit and card counts per run. ``unique_listings`` is the cumulative
    size of the ``stored`` table across all runs. ``seen`` and ``unique_listings`` are null for failed visits.
    """
    stored_ids = stored.select("listing_id")
    stored_ids = (
        stored_ids
        if will_be_broadcast(stored_ids)
        else bloom_prefilter(stored_ids, cards.select("listing_id"))
    )
    first_seen = (
        cards.groupBy("listing_id")
        .agg(F.expr(f"min(struct({', '.join(order_by)})) AS visit"))
        .join(stored_ids, "listing_id", "left_anti")
    )
    new_listing_counts = (
        first_seen.select("visit.*").groupBy(*order_by).agg(F.expr("count(*) AS n_new"))
    )
    progress = with_range_blocks(
        visits.join(new_listing_counts, list(order_by), "left"), *order_by
    )
    progress = apply_blockwise_window(
        progress, [], order_by, gained=running_sum("coalesce(n_new, 0)")
    )
    progress = apply_blockwise_window(
        progress,
        [run_column],
        order_by,
        run_visits=running_sum("1"),
        seen=running_sum("coalesce(n_listings, 0)"),
    )
    return progress.selectExpr(
        *visits.columns,
        "run_visits",
        "IF(n_listings IS NULL, NULL, seen) AS seen",
        f"IF(n_listings IS NULL, NULL, gained + {stored.count()}) AS unique_listings",
    )


def _explode_pages(searches: DataFrame, first_page: int, last_page: int) -> DataFrame:
    """Explode each search into one row per ``search_page``, distributing large ranges across tasks."""
    ranges = searches.fillna({"first_page": first_page, "last_page": last_page}).filter(
        "first_page <= last_page"
    )
    block_end = f"block_start + least(last_page - block_start, {PAGES_PER_BLOCK - 1})"
    # Set the partition count explicitly, or Spark would coalesce partitions that are still tiny at this point.
    n_partitions = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        ranges.selectExpr(
            "*",
            f"explode(sequence(first_page, last_page, {PAGES_PER_BLOCK})) AS block_start",
        )
        .repartition(n_partitions, "search_id", "block_start")
        .selectExpr(
            *ranges.columns,
            f"explode(sequence(block_start, {block_end})) AS search_page",
        )
    )


def _build_visit_plan(pages: DataFrame) -> DataFrame:
    url = "replace(url_template, '{page}', string(search_page)) AS url"
    return with_cache_key(pages.selectExpr("search_id", "visit_no", "search_page", url))
