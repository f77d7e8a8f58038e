-- Every identified card with its price and the time of its visit.
-- uses: search_page_listings
SELECT listing_id, fetched_at, visit_seq, item_pos, price_mad
FROM search_page_listings JOIN (SELECT DISTINCT visit_seq, fetched_at FROM search_visits) USING (visit_seq)
