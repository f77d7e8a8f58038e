"""Test that lookup, merge and load costs scale with batch size rather than table size."""

import random
import re
from pathlib import Path

import pytest

from forecourt.cli import discover_queries
from forecourt.jobs import cache, details, frontier, search
from forecourt.operators import bloom
from forecourt.sources.buckets import BUCKET_BYTES_SETTING, digits_of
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
)
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import estimate_parquet_bytes
from forecourt.sources.store import Store
from forecourt.streaming import ingest
from tests.support import (
    at,
    cache_key,
    card,
    append_table_file,
    create_df,
    listing,
    get_physical_plan,
    make_priced_ad_page,
    read_bytes,
    recorded_files,
    search_page,
    settings,
    shuffled_bytes,
    stop_before_publishing,
    tuples,
    visit,
)

PAGE_BYTES = 20_000


def make_incompressible_text(seed, n_bytes=PAGE_BYTES):
    """Generate seeded random hex text that compresses poorly."""
    return random.Random(seed).randbytes(n_bytes // 2).hex()


def create_bucketed_store(spark, store_dir, table, rows, n_buckets):
    store = Store(spark, store_dir)
    rows = materialize(create_df(spark, table.schema, rows))
    with settings(
        spark,
        {BUCKET_BYTES_SETTING: str(estimate_parquet_bytes(rows) // n_buckets + 1)},
    ):
        store.write(table, rows)
    return store


def measure_metric_delta(get_metric, spark, action):
    before = get_metric(spark)
    action()
    return get_metric(spark) - before


@pytest.fixture(scope="module")
def large_cache(spark, tmp_path_factory):
    pages = [
        (
            cache_key(f"s/{n}"),
            at(),
            search_page(card(n + 1)) + make_incompressible_text(n, 1_000),
        )
        for n in range(4_000)
    ]
    return create_bucketed_store(
        spark, str(tmp_path_factory.mktemp("store")), PAGE_CACHE, pages, 256
    )


@pytest.mark.parametrize("job", ["range", "sample", "lists", "lookup"])
def test_cache_lookup_opens_only_matching_bucket_files(spark, large_cache, inputs, job):
    append_table_file(inputs, SEARCHES, (1, "s/{page}", 1, 3, None))
    append_table_file(
        large_cache.root.removeprefix("file:"),
        FOUND_URLS,
        *((1, f"s/{n}", None, at()) for n in (1, 2, 3)),
    )
    Path(inputs, "list.txt").write_text("s/1\ns/2\ns/3")
    jobs = {
        "range": lambda: search.ingest_search_range(
            spark, inputs, large_cache.root
        ).rows,
        "sample": lambda: search.ingest_search_sample(
            spark, inputs, large_cache.root
        ).rows,
        "lists": lambda: cache.fetch_url_lists(
            spark, inputs, inputs, large_cache.root
        ).rows.filter("source = 'cache'"),
        "lookup": lambda: discover_queries()["lookup_cached_pages"](
            spark, large_cache.root
        ).filter("hit"),
    }
    with recorded_files() as opened_files:
        assert len(tuples(jobs[job]())) == 3
    assert len(large_cache.manifest(PAGE_CACHE).parts) == 256
    assert len([file for file in opened_files if f"/{PAGE_CACHE.name}/" in file]) == 3


def test_point_lookup_uses_predicate_pushdown_to_avoid_full_scan(
    spark, counted_reads, store_dir
):
    store = create_bucketed_store(
        spark,
        store_dir,
        PAGE_CACHE,
        [(str(n), at(), make_incompressible_text(n)) for n in range(2_000)],
        1,
    )
    matched_df = store.read(
        PAGE_CACHE,
        matching=create_df(
            spark, "cache_key string", [("77",), ("77",), (None,), ("it's",)]
        ),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert re.search(
            r"PushedFilters: \[In\(cache_key", get_physical_plan(matched_df)
        )
    full_scan_bytes = measure_metric_delta(
        read_bytes, spark, store.read(PAGE_CACHE).selectExpr("max(html)").first
    )
    assert (
        10 * measure_metric_delta(read_bytes, spark, lambda: tuples(matched_df))
        < 0.9 * 2_000 * PAGE_BYTES
        < full_scan_bytes
    )
    assert tuples(matched_df, "html") == [(make_incompressible_text(77),)]


def test_upsert_shuffle_scales_with_batch_size_not_table_size(
    spark, as_if_large, tmp_path
):
    def measure_upsert_shuffle(n_stored, n_pages):
        folder = tmp_path / f"{n_stored}-{n_pages}"
        rows = [
            listing(str(n), description=make_incompressible_text(n, 1_000))
            for n in range(1, n_stored + 1)
        ]
        store = create_bucketed_store(spark, str(folder), LISTINGS, rows, 16)
        append_table_file(
            folder,
            DETAIL_PAGES,
            *(
                (str(n), None, at(), make_priced_ad_page(n - 5 or "x", 7))
                for n in range(n_pages)
            ),
        )
        n_bytes = measure_metric_delta(
            shuffled_bytes,
            spark,
            lambda: details.ingest_details(spark, str(folder), store.root),
        )
        listings_df = store.read(LISTINGS)
        assert tuples(listings_df.selectExpr("count(*)", "count(price_mad)")) == [
            (n_stored + 6, n_pages)
        ]
        assert not re.search("Exchange|Join|Union", get_physical_plan(listings_df))
        return n_bytes

    baseline_bytes = measure_upsert_shuffle(1_000, 100)
    assert (
        measure_upsert_shuffle(20_000, 100)
        < 1.2 * baseline_bytes
        < measure_upsert_shuffle(1_000, 800) / 3
    )


def test_marking_urls_fetched_rewrites_only_affected_buckets(
    spark, as_if_large, inputs, store_dir
):
    urls = [(make_incompressible_text(n, 200), None, False) for n in range(5_000)]
    store = create_bucketed_store(spark, store_dir, SEEN_URLS, urls, 16)
    parts_before = store.manifest(SEEN_URLS).parts
    append_table_file(
        inputs,
        RESPONSES,
        *(
            (n, url, 200, at(), "")
            for n, url in enumerate([urls[0][0], urls[1][0], "unknown"])
        ),
    )
    with stop_before_publishing(SEEN_URLS):
        frontier.mark_urls_fetched(spark, inputs, store_dir)
    assert (
        measure_metric_delta(
            shuffled_bytes,
            spark,
            lambda: frontier.mark_urls_fetched(spark, inputs, store_dir),
        )
        < 20_000
    )
    assert tuples(store.read(SEEN_URLS)) == sorted(
        (url, None, n < 2) for n, (url, _, _) in enumerate(urls)
    )
    parts_after = store.manifest(SEEN_URLS).parts
    assert len(parts_after) == 16 and len(set(parts_before) & set(parts_after)) >= 14


@pytest.mark.parametrize(
    "job",
    [
        search.ingest_search_visits,
        search.ingest_search_sample,
        frontier.register_urls,
        frontier.discover_detail_urls,
    ],
)
def test_inserting_new_keys_does_not_shuffle_existing_keys(
    spark, as_if_large, inputs, store_dir, job
):
    keys = [make_incompressible_text(n, 200) for n in range(5_000)]
    page = search_page(card(keys[0], href=keys[0]), card("new", href="new"))
    append_table_file(inputs, SEARCH_LISTINGS, *map(listing, keys))
    append_table_file(inputs, SEEN_URLS, *((key, None, False) for key in keys))
    append_table_file(inputs, SEARCH_VISITS, visit(1, page))
    append_table_file(inputs, SEARCHES, (1, "s/{page}", 1, 1, None))
    append_table_file(inputs, PAGE_CACHE, (cache_key("s/1"), at(), page))
    append_table_file(
        inputs, FOUND_URLS, (1, keys[0], None, at()), (1, "new", None, at())
    )
    assert (
        measure_metric_delta(
            shuffled_bytes, spark, lambda: job(spark, inputs, store_dir)
        )
        < 5_000 * 200 / 20
    )
    store = Store(spark, store_dir, start_from=inputs)
    assert sorted(
        store.read(table).count() for table in (SEARCH_LISTINGS, SEEN_URLS)
    ) == [5_000, 5_001]


def test_table_stays_consistent_across_mixed_bucket_sizes(spark, inputs, store_dir):
    rng, expected = random.Random(5), {
        str(n): (str(n), "start", False) for n in range(60)
    }
    append_table_file(inputs, SEEN_URLS, *expected.values())
    store = Store(spark, store_dir, start_from=inputs)
    bucket_depths = set()
    steps = [
        ("merge", 1),
        ("append_missing", 10**9),
        ("compact", 10_000),
        ("append_missing", 1),
        ("merge", 10**9),
    ]
    for index, (operation, bucket_bytes) in enumerate(
        [*steps, ("patch", 1), ("merge", 10**5)]
    ):
        batch = {
            url: (url, operation, index % 2 == 0)
            for url in map(str, rng.sample(range(100), 12))
        }
        batch_df = materialize(
            create_df(spark, SEEN_URLS.schema, batch.values()).coalesce(1)
        )
        with settings(spark, {BUCKET_BYTES_SETTING: str(bucket_bytes)}):
            getattr(store, operation)(
                SEEN_URLS, *([] if operation == "compact" else [batch_df])
            )
        expected = {"compact": expected, "append_missing": batch | expected}.get(
            operation, expected | batch
        )
        bucket_depths |= set(map(digits_of, store.manifest(SEEN_URLS).parts))
        matched_df = store.read(SEEN_URLS, matching=batch_df.select("url"))
        assert tuples(matched_df) == sorted(
            expected[url] for url in batch if url in expected
        )
    assert tuples(store.read(SEEN_URLS)) == sorted(expected.values())
    assert bucket_depths == {0, 1, 2}


@pytest.mark.parametrize("bits_per_key", [1, 4])
def test_bloom_semi_join_removes_false_positives(
    spark, as_if_large, monkeypatch, bits_per_key
):
    monkeypatch.setattr(bloom, "STRICT_BITS_PER_KEY", bits_per_key)
    df = create_df(
        spark,
        "note string, key bigint",
        [*(("x", n % 900) for n in range(1_000)), ("x", None)],
    )
    keys_df = create_df(
        spark, "key bigint", [*((n,) for n in range(0, 2_000, 3)), (0,), (None,)]
    )
    assert tuples(bloom.bloom_semi_join(df, keys_df)) == sorted(
        ("x", n % 900) for n in range(0, 1_000, 3)
    )


def stream_cache_updates(*arguments):
    ingest.stream_cache_updates(*arguments).awaitTermination()


# The streaming job reads the two duplicates in separate tasks, so neither is dropped before the shuffle.
@pytest.mark.parametrize(
    ("job", "n_moved"), [(cache.update_page_cache, 1), (stream_cache_updates, 2)]
)
def test_cache_update_shuffles_only_duplicate_pages(
    spark, as_if_large, inputs, store_dir, job, n_moved
):
    def measure_update_shuffle():
        with settings(spark, {BUCKET_BYTES_SETTING: str(PAGE_BYTES)}):
            return measure_metric_delta(
                shuffled_bytes, spark, lambda: job(spark, inputs, store_dir)
            )

    page_bytes = 10 * PAGE_BYTES
    responses = [
        (n, f"ad/{n % 80}", 200, at(), make_incompressible_text(n, page_bytes))
        for n in range(160)
    ]
    append_table_file(inputs, RESPONSES, *responses[:40])
    assert measure_update_shuffle() < page_bytes / 4
    append_table_file(
        inputs,
        RESPONSES,
        *responses[40:],
        responses[40],
        (-1, "ad/41", 200, at(), None),
    )
    assert page_bytes < measure_update_shuffle() < (n_moved + 0.5) * page_bytes
    store = Store(spark, store_dir)
    assert tuples(store.read(PAGE_CACHE)) == sorted(
        (cache_key(url), at(), html) for _, url, *_, html in responses[:80]
    )
    assert set(map(digits_of, store.manifest(PAGE_CACHE).parts)) == {1}


def test_folder_compaction_does_not_shuffle_html_and_returns_only_input_pages(
    spark, as_if_large, tmp_path, store_dir
):
    def write_and_compact(name, pages):
        (tmp_path / name).mkdir()
        for key, html in pages.items():
            (tmp_path / name / f"{key}.html").write_text(html)
        bytes_before = shuffled_bytes(spark)
        result_df, metrics = cache.compact_page_folder(
            spark, str(tmp_path / name), store_dir
        )
        assert tuples(result_df) == sorted(
            (f"{key}.html", key, html, len(html)) for key, html in pages.items()
        )
        assert shuffled_bytes(spark) - bytes_before < 2 * PAGE_BYTES
        return metrics["added"]

    first_batch = {
        str(n): make_incompressible_text(n, 10 * PAGE_BYTES) for n in range(40)
    }
    second_batch = {"0": "changed", "new": make_incompressible_text("new")}
    assert [
        write_and_compact("first", first_batch),
        write_and_compact("second", second_batch),
    ] == [40, 1]
    assert (
        dict(tuples(Store(spark, store_dir).read(PAGE_CACHE), "cache_key", "html"))
        == second_batch | first_batch
    )
