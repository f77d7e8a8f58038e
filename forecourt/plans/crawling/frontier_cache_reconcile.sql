SELECT
    cache_key,
    url,
    CASE WHEN url IS NULL THEN 'unknown_url' WHEN fetched THEN 'fetched_not_cached' ELSE 'cached_not_fetched' END
        AS problem,
    saved_at
FROM (SELECT *, sha256(url)[:16] AS cache_key FROM seen_urls) FULL JOIN page_cache USING (cache_key)
WHERE fetched IS DISTINCT FROM (html IS NOT NULL)
