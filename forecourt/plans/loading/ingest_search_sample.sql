-- uses: sample_search_pages, update_page_cache, card_listings
SELECT * FROM search_listings
UNION ALL
SELECT card.* EXCLUDE (html, item_pos) REPLACE (visit.search_page AS search_page)
FROM sample_search_pages visit
JOIN update_page_cache ON cache_key = sha256(visit.url)[:16]
JOIN card_listings card USING (html)
ANTI JOIN search_listings USING (listing_id)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY search_id, visit_no, item_pos) = 1
