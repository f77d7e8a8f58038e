WITH ads AS (
    SELECT * REPLACE (coalesce(city_id, '') AS city_id) FROM search_listings
), spellings AS (
    SELECT DISTINCT ON (city_id) city_id, city
    FROM (SELECT city_id, city, count(*) AS n FROM ads WHERE city IS NOT NULL GROUP BY ALL)
    ORDER BY n DESC, city
)
SELECT
    city_id,
    spellings.city,
    count(*) AS n_listings,
    count(*) / (SELECT count(*) FROM ads) AS market_share,
    avg((seller_type = 'STORE')::INTEGER) AS store_share,
    avg(is_premium::INTEGER) AS premium_share,
    count(*) FILTER (price_mad BETWEEN 5000 AND 5000000) AS n_priced,
    median(price_mad) FILTER (price_mad BETWEEN 5000 AND 5000000) AS median_price
FROM ads LEFT JOIN spellings USING (city_id)
GROUP BY city_id, spellings.city
