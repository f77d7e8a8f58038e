"""Data quality checks for data loss, missing values, schema drift and PII leaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import ads, cards, quality, reports
from forecourt.operators.privacy import find_phone_leaks
from forecourt.sources.schemas import (
    DETAIL_PAGES,
    LISTINGS,
    SEARCH_LISTINGS,
    SEARCH_VISITS,
)
from forecourt.sources.tables import read_repartitioned, read_table


def parse_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved pages that are rejected, parsed and eligible for storage."""
    return reports.parse_yield(
        ads.select_published_ads(read_repartitioned(spark, data_dir, DETAIL_PAGES), [])
    )


def quality_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly parsed rows that lack a price or a parseable mileage."""
    search_rows = cards.search_listings(
        read_repartitioned(spark, data_dir, SEARCH_VISITS), ["visit_seq"]
    )
    search_rows = search_rows.select("visit_seq", "item_pos", "parse_errors").distinct()
    detail_rows = ads.parse_detail_listings(
        read_repartitioned(spark, data_dir, DETAIL_PAGES)
    )
    return quality.count_error_tags(
        search_rows, "search", ["no_price", "bad_mileage"]
    ).union(quality.count_error_tags(detail_rows, "detail", ["no_price", "no_mileage"]))


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source attribute keys seen each week and whether the parsers handle them."""
    card_attributes = cards.extract_card_attribute_names(
        read_repartitioned(spark, data_dir, SEARCH_VISITS), ["visit_seq", "fetched_at"]
    )
    ad_attributes = ads.with_attribute_names(
        ads.published_ads(
            read_repartitioned(spark, data_dir, DETAIL_PAGES), ["fetched_at"]
        )
    )
    return quality.attribute_drift(card_attributes.distinct(), ad_attributes)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column completeness for both listing tables."""
    detail_stats, search_stats = (
        quality.field_completeness(read_table(spark, data_dir, table), table.name)
        for table in (LISTINGS, SEARCH_LISTINGS)
    )
    return detail_stats.union(search_stats)


def phone_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored text values that still contain a phone number and return them redacted."""
    detail_leaks = find_phone_leaks(
        read_table(spark, data_dir, LISTINGS), LISTINGS.name, ["title", "description"]
    )
    return detail_leaks.union(
        find_phone_leaks(
            read_table(spark, data_dir, SEARCH_LISTINGS),
            SEARCH_LISTINGS.name,
            ["title"],
        )
    )


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which listings an ad page upsert would insert or update, and how many values it would erase."""
    batch = ads.identified_listings(read_repartitioned(spark, data_dir, DETAIL_PAGES))
    return quality.preview_upsert(
        read_table(spark, data_dir, LISTINGS), batch, ["fetched_at", "path"]
    )


def mileage_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listing's detail mileage is in kilometres or thousands of kilometres."""
    return quality.mileage_unit_check(
        *(read_table(spark, data_dir, table) for table in (LISTINGS, SEARCH_LISTINGS))
    )
