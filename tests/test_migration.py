"""Test importing flat table dumps and restoring URLs for listings ingested from HTML files."""

import pytest

from forecourt.jobs import migration, tables
from forecourt.sources.export import with_flat_schema
from forecourt.sources.schemas import (
    COLLECTION_TABLES,
    FOUND_URLS,
    LISTINGS,
    RESPONSES,
    SEARCH_LISTINGS,
    SEEN_URLS,
    SchemaError,
)
from forecourt.sources.store import KeyViolationError, Store
from forecourt.sources.tables import read_table
from tests.support import (
    at,
    cache_key,
    append_table_file,
    listing,
    stop_before_publishing,
    tuples,
)


def make_flat_listing(listing_id, **overrides):
    return listing(
        listing_id,
        **{
            "scraped_at": "2025-03-03T00:00:00+00:00",
            "parse_errors": "[]",
            **overrides,
        },
    )


def test_export_import_round_trip_is_lossless_and_idempotent(
    spark, inputs, store_dir, tmp_path
):
    edge_cases = {
        "title": " é\r\n",
        "description": "",
        "equipment": ["abs", None, "abs", '","\\\n]'],
        "is_urgent": False,
    }
    append_table_file(
        inputs,
        LISTINGS,
        listing("a", scraped_at=at(0.0000012345), price_mad=0, **edge_cases),
        listing("b"),
    )
    append_table_file(
        inputs, SEARCH_LISTINGS, listing("a", is_shop=True, parse_errors=["no_price"])
    )
    append_table_file(inputs, SEEN_URLS, ("", None, True), ("u ", "", False))
    tables.export_flat_tables(
        spark, str(tmp_path / "old"), str(tmp_path / "dump"), start_from=inputs
    )
    with stop_before_publishing(SEEN_URLS):
        migration.import_flat_tables(spark, str(tmp_path / "dump"), store_dir)
    result_df, metrics = migration.import_flat_tables(
        spark, str(tmp_path / "dump"), store_dir
    )
    store = Store(spark, store_dir)
    for table in COLLECTION_TABLES:
        imported_df = result_df.filter(
            f"table_name = '{table.name}' AND row_key = {table.key[0]}"
        ).select(table.columns)
        assert (
            tuples(imported_df)
            == tuples(store.read(table))
            == tuples(read_table(spark, inputs, table))
        )
        assert store.manifest(table).version == 1
    assert metrics == {
        "listings": 2,
        "with_price": 1,
        "urls_known": 2,
        "urls_pending": 1,
        "rejected": 0,
    }


def test_malformed_rows_are_quarantined_with_rejection_reasons(
    spark, inputs, store_dir
):
    # These values are intentionally malformed.
    invalid_rows_by_reason = {
        "no listing_id": [
            make_flat_listing(None),
            make_flat_listing(None),
            make_flat_listing(None, title="other"),
        ],
        "unreadable scraped_at": [
            make_flat_listing(text, scraped_at=text)
            for text in ("2025", "2025-02-30T00:00:00Z")
        ],
        "unreadable equipment": [
            make_flat_listing(text, equipment=text)
            for text in ("[1]", '["a"] x', '["a",]', "{}")
        ],
        "unreadable is_urgent, unreadable parse_errors": [
            make_flat_listing("both", is_urgent=2, parse_errors="")
        ],
    }
    valid_rows = [
        make_flat_listing(text, scraped_at=text)
        for text in ("2025-03-03 00:00:00", "2025-03-03T01:00:00.0+01:00")
    ]
    append_table_file(
        inputs,
        with_flat_schema(LISTINGS),
        *valid_rows,
        *(row for rows in invalid_rows_by_reason.values() for row in rows),
    )
    result_df, metrics = migration.import_flat_tables(spark, inputs, store_dir)
    assert tuples(result_df, "table_name", "scraped_at") == [("listings", at())] * 2
    rejected_df = Store(spark, store_dir).read(migration.REJECTED_ROWS)
    assert dict(tuples(rejected_df.groupBy("reason").sum("copies"))) == {
        reason: len(invalid_rows)
        for reason, invalid_rows in invalid_rows_by_reason.items()
    }
    assert (
        metrics["rejected"] == 10
        and rejected_df.filter("contains(flat_row, '\"is_urgent\":2')").count() == 1
    )


def test_import_rejects_non_flat_schema_and_duplicate_keys(
    spark, inputs, store_dir, tmp_path
):
    append_table_file(tmp_path, SEEN_URLS, ("u", None, True))
    with pytest.raises(SchemaError, match="fetched is boolean"):
        migration.import_flat_tables(spark, str(tmp_path), store_dir)
    append_table_file(
        inputs, with_flat_schema(SEEN_URLS), ("u", None, 1), ("u", None, 0)
    )
    with pytest.raises(KeyViolationError):
        migration.import_flat_tables(spark, inputs, store_dir)
    assert Store(spark, store_dir).manifest(SEEN_URLS).version == 0


def test_restore_replaces_file_paths_with_urls_and_preserves_other_values(
    spark, as_if_large, inputs, store_dir, tmp_path
):
    source_urls = ["frontier", "found", "response", "list", "other card"]
    folders = ["", "data/raw/", "C:\\raw\\", "/", ""]
    paths = {
        url: f"{folder}{cache_key(url)}.html"
        for url, folder in zip(source_urls, folders)
    }
    paths |= dict.fromkeys(["carded", "lost"], f"{cache_key('')}.html")
    file_stem = cache_key("found")
    unchanged_urls = [
        f"https://x/{file_stem}.html",
        f"x{file_stem}.html",
        f"{file_stem.upper()}.html",
        f"{file_stem}.html\n",
        "",
    ]
    listing_urls = paths | dict(zip("abcde", unchanged_urls))
    append_table_file(
        inputs,
        LISTINGS,
        *(listing(key, url=url, title=key) for key, url in listing_urls.items()),
    )
    card_urls = {
        "carded": "its card",
        "found": "outranked",
        "lost": "",
        "z": "other card",
    }
    append_table_file(
        inputs,
        SEARCH_LISTINGS,
        *(listing(key, url=url) for key, url in card_urls.items()),
    )
    append_table_file(inputs, SEEN_URLS, ("frontier", None, False), ("", None, False))
    append_table_file(inputs, FOUND_URLS, *[(1, "found", None, at())] * 2)
    append_table_file(inputs, RESPONSES, (1, "response", 404, at(), None))
    (tmp_path / "start.txt").write_text("list # by hand")

    result_df, metrics = migration.restore_listing_urls(
        spark, store_dir, inputs, str(tmp_path)
    )
    expected = [(url, url, cache_key(url), "key") for url in source_urls]
    expected += [
        ("carded", "its card", cache_key(""), "card"),
        ("lost", paths["lost"], cache_key(""), "unknown"),
    ]
    expected += [(key, url, None, "kept") for key, url in zip("abcde", unchanged_urls)]
    assert tuples(result_df) == sorted(expected)
    assert metrics == {"urls_key": 5, "urls_card": 1, "urls_unknown": 1}
    stored_df = Store(spark, store_dir).read(LISTINGS)
    assert tuples(stored_df, "listing_id", "url") == [
        row[:2] for row in sorted(expected)
    ]
    assert tuples(stored_df.drop("url")) == tuples(
        read_table(spark, inputs, LISTINGS).drop("url")
    )
    _, metrics = migration.restore_listing_urls(spark, store_dir)
    assert metrics == {"urls_key": 0, "urls_card": 0, "urls_unknown": 1}
