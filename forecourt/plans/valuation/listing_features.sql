-- uses: clean_listings
WITH cars AS (
    SELECT
        car.*,
        ('0x' || sha256(listing_id)[1])::INTEGER % 4 AS fold,
        year(scraped_at AT TIME ZONE 'UTC') - car.year AS age
    FROM clean_listings car JOIN listings USING (listing_id)
)
SELECT
    listing_id,
    fold,
    CASE WHEN age < 0 THEN 0 ELSE age END::INTEGER AS age_years,
    mileage_km / (age_years + 1) AS km_per_year,
    len(equipment)::INTEGER AS n_options,
    ln(price_mad) AS log_price,
    peers.*
FROM cars car
LEFT JOIN LATERAL (
    SELECT count(peer.price_mad) AS n_peers, avg(ln(peer.price_mad)) AS peer_log_price
    FROM cars peer
    WHERE peer.brand = car.brand AND peer.model = car.model AND peer.fold <> car.fold
) peers ON true
