-- uses: search_page_listings
SELECT * FROM search_listings
UNION ALL
SELECT * EXCLUDE (visit_seq, item_pos)
FROM search_page_listings ANTI JOIN search_listings USING (listing_id)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY visit_seq, item_pos) = 1
