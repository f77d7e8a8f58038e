"""Schemas for the input tables produced by the crawler and the tables persisted between runs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


class SchemaError(ValueError):
    """Raised when columns or data types do not match the table's schema."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, key columns and DDL schema.

    The key is unique in a stored table. In an input log, rows with the same key are duplicates.
    """

    name: str
    key: tuple[str, ...]
    schema: str

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def check(self, actual_types: Mapping[str, str]) -> None:
        """Validate column names and types, raising a :class:`SchemaError` that lists every mismatch."""
        expected_types = self.types
        errors = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
            for name, data_type in expected_types.items()
            if actual_types.get(name) != data_type
        ]
        errors += [
            f"{name} is unknown" for name in actual_types if name not in expected_types
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")


SEARCHES = Table(
    "searches",
    key=("search_id",),
    schema="search_id bigint, url_template string, first_page bigint, last_page bigint, sample_size bigint",
)

URL_LISTS = Table(
    "url_lists", key=("file_name",), schema="file_name string, content string"
)

FOUND_URLS = Table(
    "found_urls",
    key=("batch_seq", "url"),
    schema="batch_seq bigint, url string, discovered string, found_at timestamp",
)

RESPONSES = Table(
    "responses",
    key=("response_seq",),
    schema="response_seq bigint, url string, status int, fetched_at timestamp, html string",
)

SEARCH_VISITS = Table(
    "search_visits",
    key=("visit_seq",),
    schema="""visit_seq bigint, run_id bigint, search_id bigint, search_page bigint, url string,
        fetched_at timestamp, html string""",
)

DETAIL_PAGES = Table(
    "detail_pages",
    key=("path",),
    schema="path string, url string, fetched_at timestamp, html string",
)

PAGE_CACHE = Table(
    "page_cache",
    key=("cache_key",),
    schema="cache_key string, saved_at timestamp, html string",
)

SEEN_URLS = Table(
    "seen_urls", key=("url",), schema="url string, discovered string, fetched boolean"
)

# One row per ad, parsed from its detail page.
LISTINGS = Table(
    "listings",
    key=("listing_id",),
    schema="""listing_id string, url string, scraped_at timestamp, title string, description string,
        price_mad bigint, price_text string, brand string, model string, year string,
        mileage_raw double, mileage_unit string, fuel string, transmission string, doors string,
        fiscal_power string, condition string, origin string, first_owner string, city string,
        area string, seller_type string, seller_active_ads bigint, is_premium boolean,
        is_urgent boolean, list_time string, n_photos bigint, equipment array<string>,
        parse_errors array<string>""",
)

# One row per ad, parsed from its card on a search page.
SEARCH_LISTINGS = Table(
    "search_listings",
    key=("listing_id",),
    schema="""listing_id string, url string, scraped_at timestamp, search_page bigint, title string,
        price_mad bigint, year string, mileage_km bigint, mileage_text string, transmission string,
        fuel string, city string, city_id string, area_id string, seller_type string,
        is_shop boolean, is_premium boolean, is_urgent boolean, is_highlighted boolean,
        is_car_checked boolean, n_photos bigint, date_text string, category_id string,
        parse_errors array<string>""",
)

# The output tables of a crawl, excluding the raw pages.
COLLECTION_TABLES = (LISTINGS, SEARCH_LISTINGS, SEEN_URLS)
