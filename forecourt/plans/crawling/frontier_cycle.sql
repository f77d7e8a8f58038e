-- uses: unknown_urls, update_page_cache
WITH registered AS (
    SELECT url, discovered, fetched, false AS is_new FROM seen_urls
    UNION ALL
    SELECT url, discovered, false, true FROM unknown_urls
), marked AS (
    SELECT * REPLACE (fetched OR sha256(url)[:16] IN (SELECT cache_key FROM update_page_cache) AS fetched)
    FROM registered
)
SELECT *, NOT fetched AND row_number() OVER (ORDER BY fetched, discovered NULLS FIRST, url) <= 1000 AS in_next_batch
FROM marked
