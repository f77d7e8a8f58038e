"""Test the physical plan properties that queries need to scale to large tables."""

import random
import re

import pytest

from forecourt.cli import discover_queries
from forecourt.jobs import cache, details, search
from forecourt.operators.merge import keep_earliest
from forecourt.sources.schemas import (
    DETAIL_PAGES,
    FOUND_URLS,
    LISTINGS,
    PAGE_CACHE,
    RESPONSES,
    SEARCHES,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import spread
from forecourt.sources.store import Store
from forecourt.sources.tables import read_table
from tests.support import (
    at,
    cache_key,
    card,
    append_table_file,
    listing,
    get_physical_plan,
    make_priced_ad_page,
    search_page,
    settings,
    shuffled_bytes,
    tuples,
)


@pytest.fixture
def plan_of(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_physical_plan(discover_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("dataset_stats", {"price_mad", "fetched"}),
        ("frontier_cache_reconcile", {"url", "fetched", "cache_key", "saved_at"}),
        ("detail_backlog", {"listing_id", "url", "fetched", "cache_key"}),
        ("depreciation_rates", {"listing_id", "brand", "model", "year", "price_mad"}),
        ("search_summary", {"listing_id", "price_mad", "visit_seq", "html"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan_of(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_pending_urls_uses_filter_pushdown_and_top_k_without_global_sort(plan_of):
    plan = plan_of("pending_urls")
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
    assert re.search(r"PushedFilters: .*EqualTo\(fetched", plan)


def test_merge_uses_partial_aggregation_before_shuffle(spark, data_dir):
    plan = get_physical_plan(
        keep_earliest(read_table(spark, data_dir, FOUND_URLS), ["url"], ["batch_seq"])
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min_by")


def test_small_batch_lookup_does_not_shuffle_table(spark, data_dir, store_dir):
    batch_df = materialize(
        spark.range(0, 3, 1, 1).selectExpr("string(id) AS listing_id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        plan = get_physical_plan(
            Store(spark, store_dir, data_dir).read(LISTINGS, matching=batch_df)
        )
    assert "hashpartitioning" not in plan


def test_read_after_upsert_has_no_shuffle_or_join(
    spark, as_if_large, inputs, store_dir
):
    append_table_file(inputs, LISTINGS, listing("a"), listing("b"))
    append_table_file(
        inputs, DETAIL_PAGES, ("p", None, at(), make_priced_ad_page("a", 5))
    )
    plan = get_physical_plan(details.ingest_details(spark, inputs, store_dir).rows)
    assert "Exchange" not in plan and "Join" not in plan


@pytest.mark.parametrize("job", ["range", "sample", "update", "lookup"])
def test_unused_pages_are_filtered_before_any_shuffle(
    spark, as_if_large, inputs, store_dir, job
):
    def make_large_page(seed):
        return "componentProps" + random.Random(seed).randbytes(100_000).hex()

    append_table_file(inputs, SEARCHES, (1, "s/{page}", 1, 2, None))
    append_table_file(inputs, FOUND_URLS, (1, "s/1", None, at()))
    unused_pages = [
        (cache_key(f"other/{n}"), at(), make_large_page(n)) for n in range(40)
    ]
    append_table_file(
        inputs,
        PAGE_CACHE,
        (cache_key("s/1"), at(), search_page(card("a"))),
        *unused_pages,
    )
    unused_responses = [
        (n, ["s/1", "s/2", f"other/{n}"][n % 3], 200, at(), make_large_page(-n))
        for n in range(1, 40)
    ]
    append_table_file(
        inputs,
        RESPONSES,
        (0, "s/2", 200, at(), search_page(card("b"))),
        *unused_responses,
    )
    jobs = {
        "range": lambda: search.ingest_search_range(spark, inputs, store_dir).rows,
        "sample": lambda: search.ingest_search_sample(spark, inputs, store_dir).rows,
        "update": lambda: cache.update_page_cache(spark, inputs, store_dir).rows.filter(
            "added"
        ),
        "lookup": lambda: discover_queries()["lookup_cached_pages"](
            spark, inputs
        ).filter("hit"),
    }
    bytes_before = shuffled_bytes(spark)
    assert len(tuples(jobs[job]())) == (2 if job in ("range", "sample") else 1)
    assert 0 < shuffled_bytes(spark) - bytes_before < 2 * len(make_large_page(0))


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(spread(spark.range(10), "id"))
    assert "Exchange" not in get_physical_plan(spread(spark.range(10**12), "id"))
