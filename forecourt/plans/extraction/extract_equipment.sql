-- uses: detail_page_listings
SELECT path, equipment FROM detail_page_listings
