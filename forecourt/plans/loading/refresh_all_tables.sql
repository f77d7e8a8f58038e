-- uses: update_page_cache, ingest_search_visits, ingest_detail_pages, discover_detail_urls
WITH urls AS (
    SELECT url FROM seen_urls UNION SELECT url FROM found_urls UNION SELECT url FROM discover_detail_urls
)
SELECT
    (SELECT count(*) FROM update_page_cache) AS cached_pages,
    (SELECT count(*) FROM ingest_search_visits) AS search_listings,
    (SELECT count(price_mad) FROM ingest_search_visits) AS search_with_price,
    (SELECT count(*) FROM ingest_detail_pages) AS listings,
    (SELECT count(price_mad) FROM ingest_detail_pages) AS with_price,
    count(*) AS urls_known,
    count(*) FILTER (fetched IS NOT true AND sha256(url)[:16] NOT IN (SELECT cache_key FROM update_page_cache))
        AS urls_pending
FROM urls LEFT JOIN seen_urls USING (url)
