-- uses: plan_page_range, update_page_cache, card_listings
SELECT
    search_id,
    visit_no,
    search_page,
    coalesce(n, 0) AS n_listings,
    CASE WHEN html IS NULL THEN 'failed' WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM plan_page_range
LEFT JOIN update_page_cache USING (cache_key)
LEFT JOIN (SELECT html, count(*) AS n FROM card_listings GROUP BY html) USING (html)
QUALIFY visit_no <= coalesce(min(visit_no) FILTER (status = 'empty') OVER (PARTITION BY search_id), visit_no)
