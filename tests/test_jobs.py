"""Test batch job outputs, metrics and idempotency on small inputs."""

import json

import pytest

from forecourt import cli
from forecourt.jobs import cache, details, frontier, refresh, search, summaries, tables
from forecourt.sources.schemas import (
    DETAIL_PAGES,
    FOUND_URLS,
    LISTINGS,
    PAGE_CACHE,
    RESPONSES,
    SEARCH_LISTINGS,
    SEARCH_VISITS,
    SEARCHES,
    SEEN_URLS,
    SchemaError,
    Table,
)
from forecourt.sources.store import Store
from tests.support import (
    at,
    cache_key,
    card,
    append_table_file,
    listing,
    make_priced_ad_page,
    search_page,
    stop_before_publishing,
    tuples,
    visit,
)


def cached(url, html):
    return cache_key(url), at(), html


def test_search_ingest_keeps_first_record_without_backfilling_price(
    spark, inputs, store_dir
):
    append_table_file(inputs, SEARCH_LISTINGS, listing("stored", price_mad=1))
    first_visit = visit(
        1, search_page(card("a"), card("a", 5), card("stored", 9)), hours=9
    )
    append_table_file(
        inputs,
        SEARCH_VISITS,
        visit(2, search_page(card("a", 7), card("b", 0))),
        first_visit,
        first_visit,
        visit(3, None),
    )
    for _ in range(2):
        result_df, metrics = search.ingest_search_visits(spark, inputs, store_dir)
        assert tuples(result_df, "listing_id", "price_mad") == [
            ("a", None),
            ("b", 0),
            ("stored", 1),
        ]
        assert metrics == {"unique_listings": 3, "with_price": 2}


def test_range_crawl_skips_failures_stops_when_empty_and_caches_only_visited_pages(
    spark, inputs, store_dir
):
    append_table_file(
        inputs,
        SEARCHES,
        (1, "s/{page}", None, None, None),
        (2, "s/{page}", 5, 5, None),
        (3, "t/{page}", 2, 1, 1),
    )
    append_table_file(
        inputs, PAGE_CACHE, cached("s/1", search_page(card("a"), card("a")))
    )
    downloads = [
        ("s/1", 200, ""),
        ("s/2", 503, "busy"),
        ("s/3", 200, search_page(card("b"))),
        ("s/4", 200, "blocked"),
    ]
    downloads += [
        ("s/5", 200, search_page(card("c"))),
        ("s/6", 200, search_page(card("d"))),
        ("s/3", 200, ""),
    ]
    append_table_file(
        inputs,
        RESPONSES,
        *(
            (n, url, status, at(), html)
            for n, (url, status, html) in enumerate(downloads)
        ),
    )

    result_df, metrics = search.ingest_search_range(spark, inputs, store_dir)
    store = Store(spark, store_dir)
    actual = tuples(result_df, "search_id", "search_page", "listing_id")
    assert actual == [(1, 1, "a"), (1, 1, "a"), (1, 3, "b"), (2, 5, "c")]
    assert [row[-1] for row in tuples(store.read(search.RANGE_VISITS))] == [
        "ok",
        "failed",
        "ok",
        "empty",
        "ok",
    ]
    assert tuples(store.read(PAGE_CACHE), "cache_key") == sorted(
        (cache_key(f"s/{n}"),) for n in (1, 3, 4, 5)
    )
    assert metrics == {"visits": 5, "failed": 1, "seen": 4}


@pytest.mark.parametrize(
    "icon", ['<svg><title/><path d="M0"/></svg>', "<svg><STYLE type='a' /></svg>"]
)
def test_range_crawl_of_compacted_folder_continues_past_inline_svg(
    spark, inputs, store_dir, tmp_path, icon
):
    for page, html in enumerate(
        [
            icon + search_page(card("a")),
            search_page(card("b")),
            "",
            search_page(card("c")),
        ],
        1,
    ):
        (tmp_path / f"{cache_key(f's/{page}')}.html").write_text(html)
    append_table_file(inputs, SEARCHES, (1, "s/{page}", None, None, None))
    cache.compact_page_folder(spark, str(tmp_path), store_dir)
    assert tuples(
        search.ingest_search_range(spark, inputs, store_dir).rows, "listing_id"
    ) == [("a",), ("b",)]


def test_folder_crawl_never_stops_early_or_overwrites_cached_pages(
    spark, inputs, store_dir, tmp_path
):
    html_by_url = {
        "t/1": search_page(card("a", 9)),
        "s/1": "",
        "s/3": search_page(card("a"), card("old", 2)),
        "x": "other",
    }
    for url, html in html_by_url.items():
        (tmp_path / f"{cache_key(url)}.html").write_text(html)
    append_table_file(
        inputs, SEARCHES, (1, "s/{page}", 1, 3, None), (2, "t/{page}", 1, 1, None)
    )
    append_table_file(inputs, SEARCH_LISTINGS, listing("old", price_mad=1))
    for n_imported in (4, 0):
        result_df, metrics = search.crawl_page_folder(
            spark, str(tmp_path), inputs, store_dir
        )
        assert tuples(result_df, "listing_id", "search_page", "price_mad") == [
            ("a", 3, None),
            ("old", 1, 1),
        ]
        assert list(metrics.values()) == [n_imported, 3, 1, 2, 1]
        (tmp_path / f"{cache_key('s/1')}.html").write_text(search_page(card("later")))


def test_frontier_crawl_processes_pending_urls_and_resumes_after_failure(
    spark, inputs, store_dir, tmp_path
):
    (tmp_path / "seeds").write_text("done\nb\nb # again\nc\nblank\nlost")
    append_table_file(inputs, SEEN_URLS, ("done", "old", True), ("a", "old", False))
    append_table_file(
        inputs,
        PAGE_CACHE,
        cached("a", make_priced_ad_page("stored", None)),
        cached("done", make_priced_ad_page("no", 1)),
    )
    downloads = {
        "b": make_priced_ad_page("new", 5),
        "c": make_priced_ad_page("new", 6),
        "blank": "",
        "unasked": "x",
    }
    append_table_file(
        inputs,
        RESPONSES,
        *((n, url, 200, at(), html) for n, (url, html) in enumerate(downloads.items())),
    )
    append_table_file(inputs, LISTINGS, listing("stored", price_mad=1))
    assert cache_key("b") > cache_key("c")

    def run_crawl(store_dir):
        return details.crawl_ad_frontier(
            spark, str(tmp_path / "seeds"), "by hand", inputs, store_dir, at()
        )

    result_df, metrics = run_crawl(store_dir)
    assert tuples(result_df, "url", "source", "fetched", "action") == [
        ("a", "cache", True, "replaced"),
        ("b", "download", True, "inserted"),
        ("blank", "download", True, "skipped"),
        ("c", "download", True, "superseded"),
        ("lost", "failed", False, "skipped"),
    ]
    assert metrics == {
        "urls_added": 4,
        "listings": 2,
        "with_price": 1,
        "urls_known": 6,
        "urls_pending": 1,
    }
    store = Store(spark, store_dir)
    resumed_store = Store(spark, f"{store_dir}-resumed")
    assert tuples(store.read(LISTINGS), "listing_id", "url", "price_mad") == [
        ("new", "b", 5),
        ("stored", "a", None),
    ]
    assert tuples(store.read(SEEN_URLS))[:2] == [
        ("a", "old", True),
        ("b", "by hand", True),
    ]

    with stop_before_publishing(SEEN_URLS):
        run_crawl(resumed_store.root)
    run_crawl(resumed_store.root)
    assert all(
        tuples(resumed_store.read(table)) == tuples(store.read(table))
        for table in (LISTINGS, SEEN_URLS, PAGE_CACHE)
    )


def test_sampled_crawl_continues_past_empty_pages_and_resumes_after_failure(
    spark, inputs, store_dir
):
    page_order = sorted(range(1, 6), key=lambda page: cache_key(f"7:{page}"))
    html_pages = [
        search_page(card("a"), card("b")),
        None,
        "",
        search_page(card("b", 9), card("c")),
        search_page(card("x")),
    ]
    append_table_file(inputs, SEARCHES, (1, "s/{page}", 1, 5, 4))
    append_table_file(
        inputs,
        RESPONSES,
        *(
            (page, f"s/{page}", 200, at(), html)
            for page, html in zip(page_order, html_pages)
        ),
    )
    append_table_file(inputs, SEARCH_LISTINGS, listing("a", search_page=99))

    with stop_before_publishing(SEARCH_LISTINGS):
        search.ingest_search_sample(spark, inputs, store_dir, draw=7)
    result_df, _ = search.ingest_search_sample(spark, inputs, store_dir, draw=7)
    store = Store(spark, store_dir)
    assert tuples(result_df, "listing_id", "search_page") == [
        ("a", 99),
        ("b", page_order[0]),
        ("c", page_order[3]),
    ]
    assert tuples(
        store.read(search.SAMPLE_VISITS),
        "visit_no",
        "status",
        "seen",
        "unique_listings",
    ) == [
        (1, "ok", 2, 2),
        (2, "failed", None, None),
        (3, "empty", 2, 2),
        (4, "ok", 4, 3),
    ]
    assert store.read(PAGE_CACHE).count() == 3


def test_latest_ad_page_replaces_the_whole_row(spark, inputs, store_dir):
    append_table_file(
        inputs,
        LISTINGS,
        listing("a", price_mad=1, scraped_at=at(999)),
        listing("kept", price_mad=2),
    )
    append_table_file(
        inputs,
        DETAIL_PAGES,
        ("z", None, at(1), make_priced_ad_page("a", 100)),
        ("m", None, at(2), make_priced_ad_page("a", 200)),
        ("n", None, at(2), make_priced_ad_page("a", None)),
        ("no-id", None, at(3), make_priced_ad_page(0, 5)),
        ("removed", None, at(4), "Annonce supprimée"),
    )
    for _ in range(2):
        result_df, metrics = details.ingest_details(spark, inputs, store_dir)
        assert tuples(result_df, "listing_id", "url", "price_mad") == [
            ("a", "n", None),
            ("kept", "", 2),
        ]
    assert (
        metrics.items()
        >= {
            "pages": 5,
            "parsed": 4,
            "stored": 3,
            "listings": 2,
            "with_price": 1,
        }.items()
    )
    assert tuples(Store(spark, store_dir).read(details.REJECTED_PAGES)) == [
        ("removed",)
    ]


def test_page_folder_is_ingested_in_filename_order_and_compacted_once(
    spark, tmp_path, store_dir
):
    folder = tmp_path / "pages"
    folder.mkdir()
    pages = {
        "b": make_priced_ad_page(1, 20),
        "a": make_priced_ad_page(1, 10),
        "c": search_page(card(2)),
        "d": "",
    }
    for name, html in pages.items():
        (folder / f"{name}.html").write_text(html)
    result_df, metrics = details.ingest_page_folder(spark, str(folder), store_dir)
    assert tuples(result_df, "listing_id", "url", "price_mad") == [("1", "b.html", 20)]
    assert metrics.items() >= {"rejected": 2, "stored": 2, "urls_known": 0}.items()
    runs = [cache.compact_page_folder(spark, str(folder), store_dir) for _ in range(2)]
    assert [(run.figures["added"], run.rows.count()) for run in runs] == [
        (4, 4),
        (0, 4),
    ]


def test_seed_urls_are_served_from_cache_on_rerun(spark, inputs, store_dir, tmp_path):
    (tmp_path / "list.txt").write_text("old\nnew\nbroken\nnew")
    append_table_file(inputs, PAGE_CACHE, cached("old", ""))
    downloads = [
        ("new", 500, "error"),
        ("new", 200, "🚗"),
        ("new", 200, "later"),
        ("old", 200, "fresh"),
    ]
    downloads += [("broken", 200, None), ("broken", None, None), ("unlisted", 200, "x")]
    append_table_file(
        inputs,
        RESPONSES,
        *(
            (n, url, status, at(-n), html)
            for n, (url, status, html) in enumerate(downloads)
        ),
    )
    for source, n_cached in (("download", 1), ("cache", 0)):
        result_df, metrics = cache.fetch_url_lists(
            spark, str(tmp_path), inputs, store_dir
        )
        expected = [(1, "cache", 0), (2, source, 1), (3, "failed", 0), (4, source, 1)]
        assert tuples(result_df, "url_no", "source", "n_chars") == expected
        assert metrics == {"urls_loaded": 4, "pages_cached": n_cached}
    assert [
        cache.update_page_cache(spark, inputs, store_dir).figures["added"]
        for _ in range(2)
    ] == [1, 0]


def test_frontier_preserves_labels_and_fetched_flags(spark, inputs, store_dir):
    append_table_file(inputs, SEEN_URLS, ("a", "stored", True), ("z", "stored", False))
    found_urls = [
        (2, "b", "late"),
        (1, "b", None),
        (1, "b", None),
        (1, "a", "again"),
        (2, "", "x"),
        (2, "B", "x"),
    ]
    append_table_file(inputs, FOUND_URLS, *((*row, at()) for row in found_urls))
    append_table_file(
        inputs,
        RESPONSES,
        (1, "z", 200, at(), ""),
        (2, "unknown", 200, at(), ""),
        (3, "a", 404, at(), ""),
    )
    append_table_file(inputs, PAGE_CACHE, cached("B", ""))
    for n_added in (3, 0):
        result_df, metrics = frontier.frontier_cycle(
            spark, inputs, store_dir, batch_size=1
        )
        assert metrics == {"urls_added": n_added, "urls_known": 5, "urls_pending": 2}
    assert tuples(result_df, *SEEN_URLS.columns) == [
        ("", "x", False),
        ("B", "x", True),
        ("a", "stored", True),
        ("b", None, False),
        ("z", "stored", True),
    ]
    assert tuples(Store(spark, store_dir).read(frontier.NEXT_BATCH)) == [("b", None, 1)]
    assert tuples(frontier.register_urls(spark, inputs, store_dir).rows) == [
        (1, 3, 2, 0, 5),
        (2, 3, 3, 0, 5),
    ]


def test_registered_and_discovered_urls_are_persisted_to_frontier(
    spark, inputs, store_dir
):
    append_table_file(inputs, SEEN_URLS, ("known", "stored", True))
    append_table_file(
        inputs,
        FOUND_URLS,
        (2, "found", "late", at()),
        (1, "found", "early", at()),
        (1, "known", "again", at()),
    )
    append_table_file(
        inputs,
        SEARCH_VISITS,
        visit(7, search_page(card(1, href="linked"), card(2, href="found"), card(3))),
    )
    frontier.register_urls(spark, inputs, store_dir)
    registered = [("found", "early", False), ("known", "stored", True)]
    assert tuples(Store(spark, store_dir).read(SEEN_URLS)) == registered
    frontier.discover_detail_urls(spark, inputs, store_dir)
    assert tuples(Store(spark, store_dir).read(SEEN_URLS)) == [
        *registered,
        ("linked", "search/7", False),
    ]


def test_refresh_resumes_after_failure_without_rewriting_completed_tables(
    spark, inputs, store_dir
):
    append_table_file(inputs, RESPONSES, (1, "ad/1", 200, at(), "page"))
    append_table_file(
        inputs,
        SEARCH_VISITS,
        visit(1, search_page(card(1, 5, href="ad/1"), card(2, href="ad/2"))),
    )
    append_table_file(
        inputs, DETAIL_PAGES, ("p", None, at(), make_priced_ad_page(1, 5))
    )
    append_table_file(inputs, FOUND_URLS, (1, "ad/2", "by hand", at()))
    with stop_before_publishing(SEEN_URLS):
        refresh.refresh_all_tables(spark, inputs, store_dir, run_name="monday")
    result_df, _ = refresh.refresh_all_tables(
        spark, inputs, store_dir, run_name="monday"
    )
    store = Store(spark, store_dir)
    assert tuples(result_df) == [(1, 2, 1, 1, 1, 2, 1)]
    assert tuples(store.read(SEEN_URLS)) == [
        ("ad/1", "search/1", True),
        ("ad/2", "by hand", False),
    ]
    assert {
        store.manifest(table).version
        for table in (PAGE_CACHE, LISTINGS, SEARCH_LISTINGS)
    } == {1}


def test_refresh_writes_nothing_if_an_input_has_the_wrong_schema(
    spark, inputs, store_dir, tmp_path
):
    append_table_file(inputs, RESPONSES, (1, "ad/1", 200, at(), "page"))
    append_table_file(inputs, Table(FOUND_URLS.name, ("url",), "url string"), ("a",))
    with pytest.raises(SchemaError, match="found_urls"):
        refresh.refresh_all_tables(spark, inputs, store_dir)
    assert not (tmp_path / "store").exists()


def test_coverage_updates_incrementally_from_new_visits(
    spark, inputs, store_dir, tmp_path
):
    first_visit = visit(1, search_page(card("a"), card("b"), card("a")))
    append_table_file(
        inputs,
        SEARCH_VISITS,
        first_visit,
        first_visit,
        visit(2, search_page(card("c")), hours=6 * 24),
    )
    summaries.update_coverage(spark, inputs, store_dir)
    second_batch = [
        first_visit,
        visit(3, search_page(card("late")), hours=1),
        visit(4, search_page(card("d")), hours=7 * 24),
    ]
    append_table_file(str(tmp_path), SEARCH_VISITS, *second_batch)
    result_df, _ = summaries.update_coverage(spark, str(tmp_path), store_dir)
    assert [row[1:] for row in tuples(result_df)] == [
        (4, 3, 3, 3),
        (1, 1, 4, 4),
        (1, 1, 2, 5),
    ]


def test_coverage_counts_late_arriving_visit_exactly_once(spark, inputs, store_dir):
    append_table_file(
        inputs,
        SEARCH_VISITS,
        visit(5, search_page(card("a"))),
        visit(6, None, hours=48),
    )
    summaries.update_coverage(spark, inputs, store_dir)
    append_table_file(
        inputs, SEARCH_VISITS, visit(3, search_page(*map(card, range(1, 21))))
    )
    with stop_before_publishing(summaries.DAILY_SKETCHES):
        summaries.update_coverage(spark, inputs, store_dir)
    for _ in range(2):
        assert tuples(
            summaries.update_coverage(spark, inputs, store_dir).rows,
            "n_cards",
            "unique_day",
        ) == [(21, 21)]


def test_cleaning_counts_failures_and_leaves_raw_table_unchanged(
    spark, inputs, store_dir
):
    append_table_file(
        inputs,
        LISTINGS,
        listing("a", price_mad=1, year="1980 ou avant", brand=" "),
        listing("b", year="2020"),
    )
    _, failure_counts = tables.clean_listings(spark, store_dir, start_from=inputs)
    assert {column: n for column, n in failure_counts.items() if n} == {
        "price_mad": 1,
        "year": 1,
        "brand": 1,
    }
    assert Store(spark, store_dir).manifest(LISTINGS).version == 0


def test_export_fails_if_output_exists(spark, inputs, store_dir, tmp_path):
    append_table_file(
        inputs, SEARCH_LISTINGS, listing("a", is_shop=True, parse_errors=["no_price"])
    )
    tables.export_flat_tables(
        spark, store_dir, str(tmp_path / "flat"), start_from=inputs
    )
    with pytest.raises(Exception, match="already exists"):
        tables.export_flat_tables(
            spark, store_dir, str(tmp_path / "flat"), start_from=inputs
        )
    flat_df = spark.read.parquet(str(tmp_path / "flat" / SEARCH_LISTINGS.name))
    assert tuples(flat_df, "is_shop", "parse_errors") == [(1, '["no_price"]')]


def test_cli_runs_job_and_queries_its_store(spark, inputs, store_dir, tmp_path, capsys):
    append_table_file(
        inputs, SEARCH_VISITS, visit(1, search_page(card(1, 5, cityId=7)))
    )
    cli.main(
        [
            "ingest-search-visits",
            "--input-dir",
            inputs,
            "--store-dir",
            store_dir,
            "--scraped-at",
            at().isoformat(),
        ]
    )
    assert json.loads(capsys.readouterr().out) == {
        "unique_listings": 1,
        "with_price": 1,
    }
    assert tuples(Store(spark, store_dir).read(SEARCH_LISTINGS), "scraped_at") == [
        (at(),)
    ]
    cli.main(
        [
            "query",
            "city_supply",
            "--data-dir",
            store_dir,
            "--output-dir",
            str(tmp_path / "cities"),
        ]
    )
    assert tuples(
        spark.read.parquet(str(tmp_path / "cities")), "city_id", "n_listings"
    ) == [("7", 1)]
