WITH stacked AS (
    SELECT 'detail' AS source, * FROM listings UNION ALL BY NAME SELECT 'search' AS source, * FROM search_listings
)
SELECT
    listing_id,
    CASE WHEN count(*) = 2 THEN 'both' ELSE min(source) END AS source,
    any_value(title ORDER BY scraped_at DESC, source) AS title,
    any_value(price_mad ORDER BY scraped_at DESC, source) AS price_mad,
    any_value(year ORDER BY scraped_at DESC, source) AS year,
    any_value(fuel ORDER BY scraped_at DESC, source) AS fuel,
    any_value(transmission ORDER BY scraped_at DESC, source) AS transmission,
    any_value(city ORDER BY scraped_at DESC, source) AS city,
    any_value(seller_type ORDER BY scraped_at DESC, source) AS seller_type,
    any_value(brand) AS brand,
    any_value(model) AS model,
    any_value(mileage_km) AS mileage_km,
    any_value(category_id) AS category_id,
    max(scraped_at) AS last_scraped_at
FROM stacked
GROUP BY listing_id
