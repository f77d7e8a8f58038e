-- uses: detail_page_listings, card_sightings
SELECT
    path,
    ad.listing_id,
    ad.price_mad AS detail_price,
    card.visit_seq,
    card.price_mad AS card_price,
    (epoch_us(page.fetched_at) - epoch_us(card.fetched_at)) // 1000000 AS card_age_seconds,
    ad.price_mad = card.price_mad AS same_price
FROM detail_page_listings ad
JOIN detail_pages page USING (path)
LEFT JOIN card_sightings card ON card.listing_id = ad.listing_id AND card.fetched_at <= page.fetched_at
WHERE ad.listing_id <> ''
QUALIFY row_number() OVER (PARTITION BY path ORDER BY card.fetched_at DESC, card.visit_seq DESC, card.item_pos) = 1
