-- uses: clean_listings, rated_cars
WITH peers AS (
    SELECT brand, model, year, count(*) AS n, CASE WHEN n >= 5 THEN median(price_mad) END AS median_price
    FROM rated_cars
    GROUP BY brand, model, year
)
SELECT
    listing_id,
    price_mad,
    coalesce(n, 0) AS group_size,
    median_price,
    CASE
        WHEN median_price IS NULL THEN 'unrated'
        WHEN price_mad < median_price / 2 THEN 'low'
        WHEN price_mad > median_price * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM clean_listings LEFT JOIN peers USING (brand, model, year)
WHERE price_mad IS NOT NULL
