"""Graph analysis of ads, based on shared photos and links between pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.html import extract_absolute_links
from forecourt.operators.graphs import connected_components, compute_bfs_depths
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import materialize

# A photo used by more listings than this is treated as a stock image or dealer logo, not a specific car.
MAX_LISTINGS_PER_PHOTO = 10


def find_repost_groups(
    cards: DataFrame, max_listings_per_photo: int = MAX_LISTINGS_PER_PHOTO
) -> DataFrame:
    """Group listings transitively connected by shared ``photos``; the group ID is the minimum listing ID."""
    listing_photos = materialize(
        cards.selectExpr("listing_id", "explode_outer(photos) AS photo").distinct()
    )
    # One listing over the limit is enough to detect a stock image. Spark applies this filter
    # in each task before the shuffle, so even a photo used on every card does not cause skew.
    shared_photos = (
        listing_photos.filter("photo IS NOT NULL")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY photo ORDER BY listing_id) AS place"
        )
        .filter(f"place <= {max_listings_per_photo + 1}")
        .groupBy("photo")
        .agg(F.expr("collect_list(listing_id) AS ids"))
        .filter(f"size(ids) BETWEEN 2 AND {max_listings_per_photo}")
    )
    edges = shared_photos.selectExpr(
        "array_min(ids) AS source", "explode(ids) AS target"
    ).filter("source <> target")
    components = connected_components(edges.distinct()).toDF("listing_id", "component")
    groups = components.groupBy("component").agg(
        F.expr("min(listing_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return (
        listing_photos.select("listing_id")
        .distinct()
        .join(
            salted_join(components, groups, ["component"], ["listing_id"]),
            "listing_id",
            "left",
        )
        .selectExpr(
            "listing_id",
            "coalesce(group_id, listing_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def compute_link_depths(start_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each URL reachable from a start ``url`` through saved pages, with ``depth`` and ``has_page``."""
    saved_pages = pages.filter("url IS NOT NULL AND html IS NOT NULL")
    links = saved_pages.selectExpr(
        "url AS source", f"explode_outer({extract_absolute_links('html')}) AS target"
    )
    links = materialize(links.distinct())
    depths = compute_bfs_depths(
        links.filter("target IS NOT NULL"), start_urls.selectExpr("url AS node")
    ).toDF("url", "depth")
    saved_urls = links.selectExpr("source AS url", "true AS has_page").distinct()
    return depths.join(saved_urls, "url", "left").fillna({"has_page": False})
