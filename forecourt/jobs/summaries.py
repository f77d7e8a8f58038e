"""Jobs that maintain and query compact crawl summaries: cardinality sketches and a URL Bloom filter."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from forecourt.jobs.outcome import JobResult, open_store, report_job_result
from forecourt.operators.bloom import (
    build_url_filter,
    probe_url_filter,
    bloom_prefilter,
)
from forecourt.operators.cards import extract_page_listing_ids
from forecourt.operators.sketches import coverage, daily_sketches
from forecourt.operators.skew import salted_join
from forecourt.sources.schemas import FOUND_URLS, SEARCH_VISITS, SEEN_URLS, Table
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import spread
from forecourt.sources.tables import read_table

# Each load appends one sketch per day with visits. A visit counts as processed once its load's sketches are written.
DAILY_SKETCHES = Table(
    "daily_sketches",
    ("day", "load"),
    "day date, load string, n_cards bigint, sketch binary",
)
SKETCHED_VISITS = Table(
    "sketched_visits", ("visit_seq", "load"), "visit_seq bigint, load string"
)
URL_FILTER = Table(
    "url_filter", ("first_word",), "first_word bigint, words array<bigint>"
)


def update_coverage(spark: SparkSession, input_dir: str, store_dir: str) -> JobResult:
    """Build sketches for unprocessed visits, and estimate the number of distinct listings per day.

    Visits may arrive out of order, and each counts toward its fetch date. New visits are identified by
    ``visit_seq``, so old pages are not parsed again and files that hold only older visits are skipped.
    """
    store = open_store(spark, input_dir, store_dir, SEARCH_VISITS)
    visits = read_table(spark, input_dir, SEARCH_VISITS)
    load_id_expr = f"'{uuid.uuid4().hex}' AS load"
    committed_loads = store.read(DAILY_SKETCHES).select("load").distinct()
    processed_visits = salted_join(
        store.read(SKETCHED_VISITS), committed_loads, ["load"], ["visit_seq"], "inner"
    )
    new_visits = materialize(
        visits.select("visit_seq")
        .distinct()
        .join(processed_visits, "visit_seq", "left_anti")
    )
    min_seq, max_seq = new_visits.selectExpr("min(visit_seq)", "max(visit_seq)").first()
    if min_seq is not None:
        pages = spread(
            bloom_prefilter(
                visits.filter(f"visit_seq BETWEEN {min_seq} AND {max_seq}"), new_visits
            ),
            "visit_seq",
        )
        ids = (
            extract_page_listing_ids(pages, ["visit_seq", "fetched_at"])
            .join(new_visits, "visit_seq", "left_semi")
            .distinct()
        )
        cards = ids.selectExpr(
            "fetched_at", "explode_outer(array_remove(listing_ids, '')) AS listing_id"
        )
        store.append(SKETCHED_VISITS, new_visits.selectExpr("*", load_id_expr))
        store.append(
            DAILY_SKETCHES, daily_sketches(cards).selectExpr("*", load_id_expr)
        )
    sketches = store.read(DAILY_SKETCHES)
    return report_job_result(
        "coverage updated", coverage(sketches), sketches=sketches.count()
    )


def publish_url_filter(
    spark: SparkSession, input_dir: str, store_dir: str
) -> JobResult:
    """Write a Bloom filter of the frontier, and check the found URLs against the saved filter."""
    store = open_store(spark, input_dir, store_dir, FOUND_URLS, SEEN_URLS)
    url_filter = store.replace(URL_FILTER, build_url_filter(store.read(SEEN_URLS)))
    probe_results = probe_url_filter(
        read_table(spark, input_dir, FOUND_URLS), url_filter
    )
    return report_job_result(
        "URL filter published",
        probe_results,
        url_filter.selectExpr("8 * sum(size(words)) AS bytes"),
    )
