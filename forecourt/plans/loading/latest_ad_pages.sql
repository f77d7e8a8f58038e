-- The row of each listing's latest page, and its number of pages.
-- uses: detail_page_listings
SELECT ad.* EXCLUDE (path), count(*) OVER (PARTITION BY listing_id) AS n_pages
FROM detail_page_listings ad JOIN detail_pages USING (path)
WHERE listing_id <> ''
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, path DESC) = 1
