-- uses: search_page_listings
SELECT
    url,
    first(page_url ORDER BY visit_seq, item_pos) AS discovered,
    false AS fetched,
    first(listing_id ORDER BY visit_seq, item_pos) AS listing_id,
    count(*) AS n_cards
FROM search_page_listings
JOIN (SELECT DISTINCT visit_seq, url AS page_url FROM search_visits) USING (visit_seq)
ANTI JOIN seen_urls USING (url)
WHERE url <> ''
GROUP BY url
