-- uses: rated_cars
SELECT
    brand,
    model,
    count(*) AS n_listings,
    min(year) AS oldest_year,
    max(year) AS newest_year,
    exp(-regr_slope(ln(price_mad), year)) AS kept_per_year,
    exp(regr_intercept(ln(price_mad), year) + regr_slope(ln(price_mad), year) * max(year)) AS newest_price
FROM rated_cars
GROUP BY brand, model
HAVING count(DISTINCT year) >= 2
