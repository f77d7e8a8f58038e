SELECT
    listing_id,
    mileage_raw,
    mileage_km,
    CASE
        WHEN mileage_raw + mileage_km IS NULL THEN 'missing'
        WHEN abs(mileage_km - mileage_raw) < 1 THEN 'km'
        WHEN abs(mileage_km - 1000 * mileage_raw) < 1000 THEN 'thousands'
        ELSE 'conflict'
    END AS verdict
FROM listings JOIN search_listings USING (listing_id)
