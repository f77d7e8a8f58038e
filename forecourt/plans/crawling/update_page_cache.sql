-- uses: first_downloads
SELECT cache_key, saved_at, html, false AS added FROM page_cache
UNION ALL
SELECT cache_key, saved_at, html, true FROM first_downloads ANTI JOIN page_cache USING (cache_key)
