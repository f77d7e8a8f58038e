-- uses: plan_page_range, update_page_cache, card_listings
WITH visits AS (
    SELECT search_id, search_page, html
    FROM plan_page_range JOIN update_page_cache USING (cache_key)
    QUALIFY bool_and(html IN (SELECT html FROM card_listings)) OVER (PARTITION BY search_id ORDER BY search_page)
)
SELECT search_id, card.* EXCLUDE (html) REPLACE (visits.search_page AS search_page)
FROM visits JOIN card_listings card USING (html)
