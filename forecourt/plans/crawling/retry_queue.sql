-- uses: update_page_cache
SELECT
    url,
    count(*) AS attempts,
    count(*) - count(status) AS transport_errors,
    min(fetched_at) AS first_tried_at,
    max(fetched_at) AS last_tried_at,
    last(status ORDER BY fetched_at, response_seq) AS last_status
FROM (SELECT DISTINCT * FROM responses)
WHERE sha256(url)[:16] NOT IN (SELECT cache_key FROM update_page_cache)
GROUP BY url
