-- uses: page_ads
SELECT
    path, query_key, listing_id,
    CASE WHEN listing_id IS NULL THEN 'rejected' WHEN listing_id = '' THEN 'no_id' ELSE 'identified' END AS outcome
FROM detail_pages LEFT JOIN page_ads USING (html)
