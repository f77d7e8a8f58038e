"""Test named queries on small datasets against hand-calculated expected results."""

import math
from datetime import date

import pytest
from pytest import approx

from forecourt.cli import discover_queries
from forecourt.sources.schemas import (
    DETAIL_PAGES,
    FOUND_URLS,
    LISTINGS,
    PAGE_CACHE,
    RESPONSES,
    SEARCH_LISTINGS,
    SEARCH_VISITS,
    SEEN_URLS,
)
from tests.support import (
    make_ad_page,
    at,
    cache_key,
    card,
    append_table_file,
    listing,
    make_priced_ad_page,
    search_page,
    tuples,
    visit,
)


@pytest.fixture
def ask(spark, inputs):
    return lambda query_name, *columns: tuples(
        discover_queries()[query_name](spark, inputs), *columns
    )


def make_car_listing(listing_id, price, year="2020", model="m", **columns):
    return listing(
        listing_id, price_mad=price, brand="b", model=model, year=year, **columns
    )


def test_lookup_cached_pages_reports_hits_and_misses(ask, inputs):
    append_table_file(
        inputs,
        PAGE_CACHE,
        (cache_key("a"), at(), "é🚗"),
        (cache_key(""), at(), ""),
        (cache_key("z"), at(), "z"),
    )
    append_table_file(
        inputs,
        FOUND_URLS,
        *(
            (batch, url, None, at())
            for batch, url in [(1, "a"), (1, "a"), (1, "A"), (2, "")]
        ),
    )
    assert ask("lookup_cached_pages") == [
        (1, "A", cache_key("A"), False, 0, None),
        (1, "a", "ca978112ca1bbdca", True, 2, "é🚗"),
        (2, "", "e3b0c44298fc1c14", True, 0, ""),
    ]


def test_marks_urls_fetched_and_queues_failures_for_retry(ask, inputs):
    append_table_file(
        inputs,
        SEEN_URLS,
        ("done", "x", True),
        ("ok", None, False),
        ("down", "y", False),
    )
    append_table_file(inputs, PAGE_CACHE, (cache_key("done"), at(), ""))
    failed_responses = [
        (1, "down", 503, at(5), "busy"),
        (2, "down", None, at(1), None),
        (3, "down", 200, at(3), None),
    ]
    other_responses = [
        (4, "ok", 204, at(), ""),
        (5, "ok", 500, at(), ""),
        (6, "done", 404, at(), ""),
        (7, "new", 200, at(), ""),
    ]
    append_table_file(
        inputs, RESPONSES, *failed_responses, failed_responses[0], *other_responses
    )
    assert ask("mark_urls_fetched") == [
        ("done", "x", True),
        ("down", "y", False),
        ("ok", None, True),
    ]
    assert ask("retry_queue") == [("down", 3, 1, at(1), at(5), 503)]


def test_reports_frontier_cache_mismatches_and_detail_backlog(ask, inputs):
    append_table_file(
        inputs,
        SEEN_URLS,
        *(
            (url, None, url in ("fine", "lost"))
            for url in ("fine", "lost", "stale", "pending")
        ),
    )
    append_table_file(
        inputs,
        PAGE_CACHE,
        *((cache_key(url), at(), "") for url in ("fine", "stale", "stray")),
    )
    urls = ["", "stale", "new", "pending", "lost", "lost", "fine"]
    append_table_file(
        inputs,
        SEARCH_LISTINGS,
        *(listing(str(i), url=url) for i, url in enumerate(urls)),
    )
    append_table_file(inputs, LISTINGS, listing("6"))
    assert ask("frontier_cache_reconcile", "url", "problem", "saved_at") == [
        (None, "unknown_url", at()),
        ("lost", "fetched_not_cached", None),
        ("stale", "cached_not_fetched", at()),
    ]
    assert [row[-1] for row in ask("detail_backlog")] == [
        "no_url",
        "cached",
        "unregistered",
        "pending",
        "lost",
        "lost",
    ]


def test_computes_listing_lifetimes_and_run_churn(ask, inputs):
    first_visit = visit(1, search_page(card("a"), card("a"), card("b")), run_id=9)
    second_visit = visit(2, search_page(card("a"), card("c")), run_id=3, hours=25)
    append_table_file(
        inputs,
        SEARCH_VISITS,
        first_visit,
        first_visit,
        second_visit,
        visit(3, None, run_id=5, hours=30),
    )
    append_table_file(
        inputs, DETAIL_PAGES, ("p", None, at(120), make_priced_ad_page("a", 1))
    )
    assert ask("listing_lifetimes") == [
        ("a", at(), at(120), 3, 1, 3, 5, 4),
        ("b", at(), at(), 1, 0, 1, 0, 0),
        ("c", at(25), at(25), 1, 0, 1, 0, 0),
    ]
    assert ask("run_churn") == [
        (1, 3, 9, 2, 1, 1, 1, 0),
        (1, 5, 3, 0, 0, 0, 2, 1),
        (1, 9, None, 2, 0, 2, 0, 0),
    ]


def test_reports_quality_tag_counts_and_attribute_drift(ask, inputs):
    invalid_mileage_params = {
        "secondary": [{"key": "mileage_exact", "fullValue": "?"}] * 2
    }
    cards = (
        card(1, params=invalid_mileage_params),
        card(2, 0, params={"secondary": [{"key": "brand"}]}),
        card(None),
    )
    append_table_file(inputs, SEARCH_VISITS, visit(1, search_page(*cards), hours=167))
    page_with_brand = make_ad_page(
        {"params": {"primary": [{"id": "brand"}]}, "price": {"withoutCurrency": 5}}
    )
    append_table_file(
        inputs,
        DETAIL_PAGES,
        ("p", None, at(168), page_with_brand),
        ("q", None, at(), "removed"),
    )
    assert ask("quality_tag_counts") == [
        ("detail", "no_mileage", 1, 1, 1, 1.0),
        ("detail", "no_price", 1, 0, 0, 0.0),
        ("search", "bad_mileage", 2, 1, 2, 0.5),
        ("search", "no_price", 2, 1, 1, 0.5),
    ]
    assert ask("attribute_drift") == [
        ("detail", date(2025, 3, 10), "brand", 1, 1.0, True),
        ("search", date(2025, 3, 3), "brand", 1, 0.5, False),
        ("search", date(2025, 3, 3), "mileage_exact", 1, 0.5, True),
    ]


def test_phone_leak_audit_detects_unredacted_numbers(ask, inputs):
    append_table_file(
        inputs,
        LISTINGS,
        listing(
            "a",
            title="06 00 00 00 01 ou +212700000002",
            description="[PHONE] 0800000003",
        ),
    )
    append_table_file(
        inputs, SEARCH_LISTINGS, listing("a", title="tel:0500000004."), listing("b")
    )
    assert ask("phone_leak_audit") == [
        ("listings", "a", "title", 2, "[PHONE] ou [PHONE]"),
        ("search_listings", "a", "title", 1, "tel:[PHONE]."),
    ]


def test_upsert_change_report_classifies_changes(ask, inputs):
    existing_values = {
        "price_mad": 5,
        "parse_errors": ["no_mileage"],
        "url": "elsewhere",
    }
    append_table_file(
        inputs,
        LISTINGS,
        listing("same", **existing_values),
        listing("other", title="gone", **existing_values),
    )
    ads = [("same", 9), ("same", 5), ("other", 6), ("new", 1)]
    append_table_file(
        inputs,
        DETAIL_PAGES,
        *((str(i), None, at(i), make_priced_ad_page(*ad)) for i, ad in enumerate(ads)),
    )
    assert ask("upsert_change_report") == [
        ("new", 1, "inserted", [], 0),
        ("other", 1, "changed", ["price_mad", "title"], 1),
        ("same", 2, "unchanged", [], 0),
    ]


def test_mileage_unit_check_infers_units(ask, inputs):
    mileage_cases = {
        "conflict": (120, 121_000),
        "km": (0, 0),
        "missing": (None, 5),
        "thousands": (120, 120_999),
    }
    append_table_file(
        inputs,
        LISTINGS,
        *(listing(name, mileage_raw=raw) for name, (raw, _) in mileage_cases.items()),
        listing("alone"),
    )
    append_table_file(
        inputs,
        SEARCH_LISTINGS,
        *(listing(name, mileage_km=km) for name, (_, km) in mileage_cases.items()),
    )
    assert ask("mileage_unit_check") == [
        (name, *mileages, name) for name, mileages in mileage_cases.items()
    ]


def test_unified_listings_prefers_latest_non_null_values(ask, inputs):
    append_table_file(
        inputs,
        LISTINGS,
        *(
            listing(listing_id, title="page", price_mad=7)
            for listing_id in ("later", "page", "tie")
        ),
    )
    search_listings = (
        listing("card"),
        listing("later", title="", scraped_at=at(1)),
        listing("tie", title="card", city="Fès"),
    )
    append_table_file(inputs, SEARCH_LISTINGS, *search_listings)
    assert ask(
        "unified_listings",
        "listing_id",
        "source",
        "title",
        "price_mad",
        "city",
        "last_scraped_at",
    ) == [
        ("card", "search", None, None, None, at()),
        ("later", "both", "", 7, None, at(1)),
        ("page", "detail", "page", 7, None, at()),
        ("tie", "both", "page", 7, "Fès", at()),
    ]


def test_market_price_table_rolls_up_price_quartiles(ask, inputs):
    cars = (
        make_car_listing("1", 10_000, mileage_raw=50),
        make_car_listing("2", 20_000),
        make_car_listing("3", 60_000, "2021"),
    )
    cars += make_car_listing("placeholder", 1), make_car_listing("no year", 9_000, None)
    append_table_file(inputs, LISTINGS, *cars)
    overall_stats = 3, 15_000, 20_000, 40_000, 50_000
    assert ask("market_price_table") == [
        ("all", "*", "*", "*", *overall_stats),
        ("brand", "b", "*", "*", *overall_stats),
        ("model", "b", "m", "*", *overall_stats),
        ("year", "b", "m", "2020", 2, 12_500, 15_000, 17_500, 50_000),
        ("year", "b", "m", "2021", 1, 60_000, 60_000, 60_000, None),
    ]


def test_equipment_price_premium_compares_within_peer_groups(ask, inputs):
    cars = make_car_listing(
        "1", 30_000, equipment=["abs", "gps", "gps"]
    ), make_car_listing("2", 20_000, equipment=["abs"])
    append_table_file(
        inputs,
        LISTINGS,
        *cars,
        make_car_listing("without peers", 90_000, "1999", equipment=["gps"]),
    )
    assert ask("equipment_price_premium") == [
        ("abs", 2, 0, None),
        ("gps", 1, 1, approx(1.5)),
    ]


def test_estimates_depreciation_rates_for_models_with_multiple_years(ask, inputs):
    cars = (
        make_car_listing("1", 100_000),
        make_car_listing("2", 90_000, "2019"),
        make_car_listing("3", 72_900, "2017"),
        make_car_listing("4", 50_000, model="of one year"),
    )
    append_table_file(inputs, LISTINGS, *cars)
    assert ask("depreciation_rates") == [
        ("b", "m", 3, 2017, 2020, approx(0.9), approx(100_000))
    ]


def test_computes_listing_features(ask, inputs):
    # The SHA-256 digests of these listing IDs start with c, 3, 2 and 6.
    cars = make_car_listing(
        "a", 10_000, "2021", mileage_raw=50, equipment=["x", "x"]
    ), make_car_listing("b", 40_000, "2030")
    append_table_file(
        inputs,
        LISTINGS,
        *cars,
        make_car_listing("c", None, None),
        make_car_listing("1", 20_000, model=None),
    )
    low_log_price, mid_log_price, high_log_price = (
        approx(math.log(price)) for price in (10_000, 20_000, 40_000)
    )
    assert ask("listing_features") == [
        ("1", 2, 5, None, 0, mid_log_price, 0, None),
        ("a", 0, 4, 10_000, 1, low_log_price, 1, high_log_price),
        ("b", 3, 0, None, 0, high_log_price, 1, low_log_price),
        ("c", 2, None, None, 0, None, 2, mid_log_price),
    ]
