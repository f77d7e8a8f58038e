SELECT
    listing_id,
    url,
    CASE
        WHEN url = '' THEN 'no_url'
        WHEN sha256(url)[:16] IN (SELECT cache_key FROM page_cache) THEN 'cached'
        WHEN fetched IS NULL THEN 'unregistered'
        WHEN fetched THEN 'lost'
        ELSE 'pending'
    END AS state
FROM search_listings ANTI JOIN listings USING (listing_id) LEFT JOIN seen_urls USING (url)
