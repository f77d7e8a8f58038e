-- uses: ad_listings
SELECT page.path, ad.* EXCLUDE (html) REPLACE (coalesce(page.url, page.path) AS url)
FROM detail_pages page JOIN ad_listings ad USING (html)
