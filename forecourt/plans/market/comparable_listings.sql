-- uses: clean_listings
WITH pairs AS (
    SELECT
        car.listing_id,
        other.listing_id AS comparable_id,
        abs(car.mileage_km - other.mileage_km) + 20000 * abs(car.year - other.year) AS distance,
        other.price_mad AS comparable_price
    FROM clean_listings car JOIN clean_listings other USING (brand, model)
    WHERE car.listing_id <> other.listing_id AND other.price_mad IS NOT NULL AND distance IS NOT NULL
)
SELECT
    listing_id,
    (row_number() OVER (PARTITION BY listing_id ORDER BY distance, comparable_id))::INTEGER AS position,
    * EXCLUDE (listing_id)
FROM pairs
QUALIFY position <= 5
