-- uses: search_page_listings
SELECT visit_seq, item_pos, listing_id, year, transmission, fuel FROM search_page_listings
