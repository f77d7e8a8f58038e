"""Test streams with late, duplicate and out-of-order input, and failures between writes within a micro-batch."""

import os
import shutil
from pathlib import Path

import pytest

from forecourt.jobs import search
from forecourt.operators.ads import identified_listings
from forecourt.operators.cleaning import clean_listings
from forecourt.pricing.model import PriceModel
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
from forecourt.sources.store import Store
from forecourt.sources.tables import read_table
from forecourt.streaming import frontier, ingest, monitoring
from forecourt.streaming.runner import Pace
from tests.support import (
    make_ad_page,
    at,
    cache_key,
    card,
    append_table_file,
    create_df,
    listing,
    make_priced_ad_page,
    read_bytes,
    recorded_plans,
    search_page,
    settings,
    shuffled_bytes,
    stop_before_publishing,
    tuples,
    visit,
)


@pytest.fixture
def store(spark, inputs, store_dir):
    return Store(spark, store_dir, start_from=inputs)


@pytest.fixture
def catch_up(spark, inputs, store_dir):
    return lambda start_stream, **options: start_stream(
        spark, inputs, store_dir, **options
    ).awaitTermination()


@pytest.fixture(
    params=["small batch", "large batch", "large batch and far larger table"]
)
def any_size(request, monkeypatch):
    """Parametrize a test over the strategies frontier streams use to join a batch with their stored tables."""
    if request.param != "small batch":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(
            frontier, "LOOKUP_COST", 10**6 if request.param == "large batch" else 0
        )


def test_search_ingest_commits_each_batch_and_resumes(inputs, store, catch_up):
    append_table_file(inputs, SEARCH_LISTINGS, listing("stored", price_mad=1))
    first_visit = visit(1, search_page(card("a"), card("stored", 2)))
    append_table_file(inputs, SEARCH_VISITS, first_visit)
    for file in Path(inputs, "search_visits.parquet").iterdir():
        os.utime(file, (file.stat().st_mtime - 60,) * 2)
    append_table_file(
        inputs,
        SEARCH_VISITS,
        visit(2, search_page(card("a", 3), card("b", 4)), hours=-999),
        first_visit,
    )
    with stop_before_publishing(SEARCH_LISTINGS):
        catch_up(ingest.stream_search_ingest, start_from=inputs, pace=Pace(max_files=1))
    catch_up(ingest.stream_search_ingest, start_from=inputs, pace=Pace(max_files=1))
    assert tuples(store.read(SEARCH_LISTINGS), "listing_id", "price_mad") == [
        ("a", None),
        ("b", 4),
        ("stored", 1),
    ]
    assert store.manifest(SEARCH_LISTINGS).version == 2


def test_micro_batch_bytes_read_are_independent_of_table_size(
    spark, counted_reads, tmp_path
):
    def measure_second_batch_bytes_read(n_stored):
        data_dir = tmp_path / str(n_stored)
        data_dir.mkdir()
        store = Store(spark, str(data_dir / "store"))
        append_table_file(
            data_dir,
            SEARCH_LISTINGS,
            *(listing(cache_key(str(n))) for n in range(n_stored)),
        )
        for seq in (1, 2):
            append_table_file(
                data_dir,
                SEARCH_VISITS,
                visit(seq, search_page(card(cache_key("0"), 5), card(1), card(seq))),
            )
            bytes_before = read_bytes(spark)
            query = ingest.stream_search_ingest(
                spark, str(data_dir), store.root, start_from=str(data_dir)
            )
            query.awaitTermination()
            batch_bytes = read_bytes(spark) - bytes_before
            store.compact(SEARCH_LISTINGS)
        assert query.lastProgress.stateOperators[0].numRowsTotal == n_stored + 2
        assert (
            store.read(SEARCH_LISTINGS).filter("price_mad IS NULL").count()
            == n_stored + 2
        )
        return batch_bytes

    assert measure_second_batch_bytes_read(50_000) == pytest.approx(
        measure_second_batch_bytes_read(1), rel=0.05
    )


def test_batch_replay_after_write_is_idempotent(inputs, store, catch_up, monkeypatch):
    append_table_file(inputs, SEARCH_VISITS, visit(1, search_page(card("a", 1))))
    catch_up(ingest.stream_search_ingest)
    append_table_file(
        inputs, SEARCH_VISITS, visit(2, search_page(card("b", 2), card("b", 3)))
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(
            Store, "append", lambda *args, append=Store.append: (append(*args), 1 / 0)
        )
        catch_up(ingest.stream_search_ingest)
    append_table_file(
        inputs,
        SEARCH_VISITS,
        visit(3, search_page(card("a", 4), card("b", 4), card("c", 4))),
    )
    catch_up(ingest.stream_search_ingest)
    rows = tuples(store.read(SEARCH_LISTINGS), "scraped_at", "listing_id", "price_mad")
    assert [row[1:] for row in rows] == [("a", 1), ("b", 2), ("c", 4)] and len(
        {row[0] for row in rows}
    ) == 3


def test_search_stream_detects_external_writes_and_recovers_from_state_loss(
    spark, inputs, store, tmp_path
):
    def run_search_stream(store_dir):
        ingest.stream_search_ingest(spark, inputs, store_dir).awaitTermination()

    append_table_file(
        inputs, SEARCH_VISITS, visit(1, search_page(card("a", 1), card("pending", 1)))
    )
    with stop_before_publishing(SEARCH_LISTINGS):
        run_search_stream(store.root)
    append_table_file(
        tmp_path,
        SEARCH_VISITS,
        visit(2, search_page(card("pending", 2), card("later", 2))),
    )
    search.ingest_search_visits(spark, str(tmp_path), store.root)
    append_table_file(
        inputs, SEARCH_VISITS, visit(3, search_page(card("later", 3), card("b", 3)))
    )
    run_search_stream(store.root)
    expected = [("a", 1), ("b", 3), ("later", 2), ("pending", 2)]
    assert tuples(store.read(SEARCH_LISTINGS), "listing_id", "price_mad") == expected

    copy_dir = str(
        shutil.copytree(
            tmp_path / "store",
            tmp_path / "copy",
            ignore=shutil.ignore_patterns("_progress"),
        )
    )
    run_search_stream(copy_dir)
    assert (
        tuples(read_table(spark, copy_dir, SEARCH_LISTINGS), "listing_id", "price_mad")
        == expected
    )


def test_running_search_stream_detects_external_write_between_batches(
    spark, inputs, store
):
    query = ingest.stream_search_ingest(
        spark, inputs, store.root, pace=Pace(interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        store.append(
            SEARCH_LISTINGS,
            create_df(spark, SEARCH_LISTINGS.schema, [listing("loaded", price_mad=0)]),
        )
        for seq, listing_id in enumerate(["a", "loaded"], 1):
            visits_df = create_df(
                spark,
                SEARCH_VISITS.schema,
                [visit(seq, search_page(card(listing_id, seq)))],
            )
            visits_df.write.mode("append").parquet(
                f"{inputs}/{SEARCH_VISITS.name}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(store.read(SEARCH_LISTINGS), "listing_id", "price_mad") == [
        ("a", 1),
        ("loaded", 0),
    ]


def test_late_ad_page_does_not_overwrite_newer_record(inputs, store, catch_up):
    append_table_file(
        inputs,
        LISTINGS,
        listing("a", price_mad=1, scraped_at=at(999)),
        listing("kept", price_mad=2),
    )
    append_table_file(
        inputs,
        DETAIL_PAGES,
        ("p", None, at(5), make_priced_ad_page("a", None)),
        ("q", None, at(5), make_priced_ad_page("b", 3)),
    )
    catch_up(ingest.stream_detail_upsert, start_from=inputs)
    append_table_file(
        inputs,
        DETAIL_PAGES,
        ("z", None, at(4), make_priced_ad_page("a", 4)),
        ("r", None, at(5), make_priced_ad_page("b", 5)),
    )
    with stop_before_publishing(ingest.LISTING_SOURCES):
        catch_up(ingest.stream_detail_upsert, start_from=inputs)
    catch_up(ingest.stream_detail_upsert, start_from=inputs)
    assert tuples(store.read(LISTINGS), "listing_id", "price_mad") == [
        ("a", None),
        ("b", 5),
        ("kept", 2),
    ]
    assert tuples(store.read(ingest.LISTING_SOURCES), "path") == [("p",), ("r",)]


def test_cache_stream_inserts_first_successful_response_exactly_once(
    inputs, store, catch_up
):
    append_table_file(inputs, PAGE_CACHE, (cache_key("old"), at(), "stored"))
    append_table_file(
        inputs,
        RESPONSES,
        (1, "old", 200, at(), "fresh"),
        (2, "a", 200, at(), ""),
        (3, "b", 503, at(), "busy"),
    )
    with stop_before_publishing(PAGE_CACHE):
        catch_up(ingest.stream_cache_updates, start_from=inputs)
    append_table_file(
        inputs,
        RESPONSES,
        (2, "a", 200, at(), ""),
        (4, "a", 200, at(), "again"),
        (5, "b", 200, at(-99), "ok"),
    )
    catch_up(ingest.stream_cache_updates, start_from=inputs)
    assert tuples(store.read(PAGE_CACHE), "html") == [("",), ("ok",), ("stored",)]
    assert tuples(store.read(ingest.CACHE_LOG), "url", "response_seq", "n_chars") == [
        ("a", 2, 0),
        ("b", 5, 2),
    ]


def test_frontier_stream_updates_only_its_own_labels_and_tracks_downloads_before_discovery(
    inputs, store, catch_up
):
    append_table_file(
        inputs, SEEN_URLS, ("known", "stored", False), ("done", None, True)
    )
    append_table_file(
        inputs, FOUND_URLS, (5, "new", "fifth", at()), (5, "done", "fifth", at())
    )
    append_table_file(
        inputs,
        RESPONSES,
        *(
            (n, url, 200, at(), "")
            for n, url in enumerate(["early", "never found", "known"])
        ),
    )
    with stop_before_publishing(SEEN_URLS):
        catch_up(frontier.stream_frontier, start_from=inputs)
    append_table_file(
        inputs,
        FOUND_URLS,
        (1, "new", None, at()),
        (1, "known", "first", at()),
        (9, "early", "ninth", at()),
    )
    catch_up(frontier.stream_frontier, start_from=inputs)
    assert tuples(store.read(SEEN_URLS)) == [
        ("done", None, True),
        ("early", "ninth", True),
        ("known", "stored", True),
        ("new", None, False),
    ]


def test_frontier_batch_scans_stored_frontier_once(spark, inputs, store, catch_up):
    append_table_file(
        inputs, FOUND_URLS, (5, "a", "fifth", at()), (5, "b", "fifth", at())
    )
    catch_up(frontier.stream_frontier)
    append_table_file(
        inputs,
        FOUND_URLS,
        (1, "a", "first", at()),
        (9, "b", "ninth", at()),
        (9, "c", "ninth", at()),
    )
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), recorded_plans() as plans:
        catch_up(frontier.stream_frontier)
    assert len([plan for plan in plans if f"/{SEEN_URLS.name}/" in plan]) == 1
    assert tuples(store.read(SEEN_URLS), "url", "discovered") == [
        ("a", "first"),
        ("b", "fifth"),
        ("c", "ninth"),
    ]


def test_frontier_stream_handles_null_empty_and_duplicate_urls(
    any_size, inputs, store, catch_up
):
    append_table_file(
        inputs,
        SEEN_URLS,
        ("known", None, False),
        ("unflagged", "stored", None),
        ("unoffered", "stored", None),
    )
    discoveries = [
        (5, url, "fifth", at()) for url in (None, "", "known", "unflagged")
    ] + [(5, "unlabelled", None, at())]
    append_table_file(inputs, FOUND_URLS, *discoveries, *discoveries)
    catch_up(frontier.stream_frontier, start_from=inputs)
    append_table_file(inputs, FOUND_URLS)
    catch_up(frontier.stream_frontier, start_from=inputs)
    append_table_file(
        inputs,
        FOUND_URLS,
        *discoveries,
        (1, "", None, at()),
        (1, "unlabelled", "", at()),
    )
    append_table_file(
        inputs,
        RESPONSES,
        *(
            (n, url, 200, at(), "")
            for n, url in enumerate([None, "unflagged", "unoffered"])
        ),
    )
    catch_up(frontier.stream_frontier, start_from=inputs)
    assert tuples(store.read(SEEN_URLS)) == [
        (None, None, True),
        ("", None, False),
        ("known", None, False),
        ("unflagged", "fifth", True),
        ("unlabelled", "", False),
        ("unoffered", "stored", None),
    ]


def test_late_discovery_recomputes_latency_using_earlier_download(
    inputs, store, catch_up
):
    append_table_file(
        inputs,
        FOUND_URLS,
        (1, "a", None, at(5)),
        (1, "b", None, at(5)),
        (1, "waiting", None, at(5)),
    )
    downloads = [("a", 1), ("a", 3), ("a", 7), ("waiting", 4), ("never found", 9)]
    append_table_file(
        inputs,
        RESPONSES,
        *((n, url, 200, at(hours), "") for n, (url, hours) in enumerate(downloads)),
    )
    with stop_before_publishing(frontier.DISCOVERY_LATENCY):
        catch_up(frontier.stream_discovery_latency)
    append_table_file(inputs, FOUND_URLS, (2, "a", None, at(2)))
    append_table_file(
        inputs, RESPONSES, (8, "b", 200, at(5), ""), (9, "waiting", 404, at(6), "")
    )
    catch_up(frontier.stream_discovery_latency)
    assert tuples(store.read(frontier.DISCOVERY_LATENCY)) == [
        ("a", at(2), at(3), 3600),
        ("b", at(5), at(5), 0),
        ("waiting", at(5), None, None),
    ]


def test_large_latency_batch_builds_no_bloom_filter_and_skips_unchanged_urls(
    as_if_large, inputs, store, catch_up
):
    urls = [cache_key(str(n)) for n in range(20_000)]
    append_table_file(inputs, FOUND_URLS, *((1, url, None, at(5)) for url in urls))
    catch_up(frontier.stream_discovery_latency)
    append_table_file(
        inputs,
        FOUND_URLS,
        *((2, url, None, at(6)) for url in [*urls, "new"]),
        (3, urls[0], None, at(4)),
    )
    with recorded_plans() as plans:
        catch_up(frontier.stream_discovery_latency)
    assert not [plan for plan in plans if "bit_or" in plan]
    latest_patch = store.manifest(frontier.DISCOVERY_LATENCY).patches[-1]
    patch_df = store.spark.read.parquet(
        f"{store.root}/{frontier.DISCOVERY_LATENCY.name}/{latest_patch}"
    )
    assert tuples(patch_df, "url", "first_found_at") == [
        (urls[0], at(4)),
        ("new", at(6)),
    ]
    assert store.read(frontier.DISCOVERY_LATENCY).count() == 20_001


def test_reading_patch_only_table_triggers_no_spark_job(spark, as_if_large, store):
    for hours in (2, 1):
        patch_df = create_df(
            spark, frontier.DISCOVERY_LATENCY.schema, [("a", at(hours), None, None)]
        )
        store.patch(frontier.DISCOVERY_LATENCY, patch_df)
    with recorded_plans() as plans:
        latency_df = store.read(frontier.DISCOVERY_LATENCY)
    assert not plans and tuples(latency_df) == [("a", at(1), None, None)]


def test_small_latency_batch_does_not_shuffle_large_table(
    spark, as_if_large, inputs, catch_up
):
    shuffle_sizes = []
    for n_urls in (50_000, 600):
        append_table_file(
            inputs,
            FOUND_URLS,
            *((n_urls, cache_key(str(n)), None, at(n_urls)) for n in range(n_urls)),
        )
        bytes_before = shuffled_bytes(spark)
        catch_up(frontier.stream_discovery_latency)
        shuffle_sizes.append(shuffled_bytes(spark) - bytes_before)
    assert shuffle_sizes[1] < shuffle_sizes[0] / 10


def test_latency_stream_handles_null_empty_and_duplicate_rows(
    any_size, inputs, store, catch_up
):
    discoveries = [(1, url, None, at(5)) for url in (None, "", "a", "quiet")] + [
        (1, "timeless", None, None)
    ]
    downloads = [
        (n, url, 200, at(8), "")
        for n, url in enumerate([None, "a", "quiet", "timeless", "found later"])
    ]
    append_table_file(inputs, FOUND_URLS, *discoveries, *discoveries)
    append_table_file(
        inputs,
        RESPONSES,
        *downloads,
        *downloads,
        (5, "", 200, None, ""),
        (6, "", 200, at(4), ""),
    )
    catch_up(frontier.stream_discovery_latency)
    append_table_file(inputs, RESPONSES)
    catch_up(frontier.stream_discovery_latency)
    append_table_file(
        inputs,
        FOUND_URLS,
        *discoveries[:2],
        (2, "a", None, None),
        (2, "found later", None, at(7)),
    )
    append_table_file(
        inputs,
        RESPONSES,
        *downloads[:2],
        (7, "a", 200, at(7), ""),
        (8, "a", None, at(6), ""),
    )
    catch_up(frontier.stream_discovery_latency)
    assert tuples(store.read(frontier.DISCOVERY_LATENCY)) == [
        ("", at(5), None, None),
        ("a", at(5), at(7), 7200),
        ("found later", at(7), at(8), 3600),
        ("quiet", at(5), at(8), 10800),
    ]


def test_stream_starts_when_one_source_has_no_data_yet(inputs, store, catch_up):
    append_table_file(inputs, FOUND_URLS, (1, "a", None, at()))
    catch_up(frontier.stream_discovery_latency)
    assert tuples(store.read(frontier.DISCOVERY_LATENCY)) == [("a", at(), None, None)]


def test_fetch_health_updates_past_hours_and_deduplicates_responses(
    inputs, store, catch_up
):
    success = (1, "u", 200, at(0.1), "")
    append_table_file(
        inputs,
        RESPONSES,
        success,
        success,
        (2, "u", 429, at(0.9), "slow down"),
        (3, "u", 500, at(999), ""),
    )
    with stop_before_publishing(monitoring.FETCH_HEALTH):
        catch_up(monitoring.stream_fetch_health)
    append_table_file(
        inputs,
        RESPONSES,
        success,
        (4, "u", None, at(), None),
        (5, "u", 200, at(0.5), None),
    )
    catch_up(monitoring.stream_fetch_health)
    assert tuples(store.read(monitoring.FETCH_HEALTH)) == [
        (at(), 4, 1, 1, 0, 1, 1, 0.75),
        (at(999), 1, 0, 0, 1, 0, 0, 1.0),
    ]


def test_each_price_drop_is_emitted_exactly_once(inputs, store, catch_up):
    append_table_file(
        inputs,
        SEARCH_LISTINGS,
        listing("a", price_mad=90_000),
        listing("b", price_mad=99_999_999),
    )
    first_visit = visit(
        1,
        search_page(
            card("a", 80_000), card("b", 50_000), card("a", 1), card("a", 95_000)
        ),
    )
    second_visit = visit(2, search_page(card("b", 60_000)))
    append_table_file(inputs, SEARCH_VISITS, first_visit, first_visit, second_visit)
    with stop_before_publishing(monitoring.KNOWN_PRICES):
        catch_up(monitoring.stream_price_drops, start_from=inputs)
    append_table_file(
        inputs,
        SEARCH_VISITS,
        first_visit,
        visit(3, search_page(card("a", 94_000), card("b", 55_000))),
    )
    catch_up(monitoring.stream_price_drops, start_from=inputs)
    assert tuples(
        store.read(monitoring.PRICE_DROPS),
        "listing_id",
        "visit_seq",
        "old_price",
        "new_price",
    ) == [
        ("a", 1, 90_000, 80_000),
        ("a", 3, 95_000, 94_000),
        ("b", 3, 60_000, 55_000),
    ]


def test_streaming_estimates_match_batch_estimates_from_initial_model(
    spark, inputs, store, catch_up
):
    def make_detail_page_row(brand):
        return (
            brand,
            None,
            at(),
            make_ad_page(
                {
                    "listId": 1,
                    "params": {"primary": [{"id": "brand", "textValue": brand}]},
                }
            ),
        )

    prices = {"cheap": 50_000, "dear": 200_000}
    append_table_file(
        inputs,
        LISTINGS,
        *(
            listing(f"{b}{n}", brand=b, price_mad=p)
            for b, p in prices.items()
            for n in range(20)
        ),
    )
    append_table_file(
        inputs,
        DETAIL_PAGES,
        make_detail_page_row("Cheap"),
        make_detail_page_row("unseen"),
    )
    catch_up(monitoring.stream_price_estimates, start_from=inputs)
    append_table_file(
        inputs,
        LISTINGS,
        *(listing(f"later{n}", brand="dear", price_mad=900_000) for n in range(99)),
    )
    append_table_file(
        inputs,
        DETAIL_PAGES,
        make_detail_page_row("Dear"),
        make_detail_page_row("Cheap"),
    )
    catch_up(monitoring.stream_price_estimates, start_from=inputs)

    streaming_estimates = tuples(
        store.read(monitoring.PAGE_ESTIMATES), "path", "estimate_mad"
    )
    distinct_pages_df = read_table(spark, inputs, DETAIL_PAGES).distinct()
    cars_df = clean_listings(identified_listings(distinct_pages_df), keep=["path"])
    assert streaming_estimates == tuples(
        PriceModel.load(store, monitoring.STREAM_MODEL).estimate(cars_df, keep=["path"])
    )
    assert dict(streaming_estimates) == pytest.approx(
        {"Cheap": 50_000, "Dear": 200_000, "unseen": 100_000}, rel=0.02
    )
