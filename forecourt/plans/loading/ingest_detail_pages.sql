-- uses: latest_ad_pages
SELECT * FROM listings ANTI JOIN latest_ad_pages USING (listing_id)
UNION ALL
SELECT * EXCLUDE (n_pages) FROM latest_ad_pages
