-- uses: detail_page_listings
SELECT path, n_photos FROM detail_page_listings
