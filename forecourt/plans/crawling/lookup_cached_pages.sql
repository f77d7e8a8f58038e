SELECT batch_seq, url, cache_key, html IS NOT NULL AS hit, coalesce(length(html), 0) AS n_chars, html
FROM (SELECT DISTINCT batch_seq, url, sha256(url)[:16] AS cache_key FROM found_urls)
LEFT JOIN page_cache USING (cache_key)
