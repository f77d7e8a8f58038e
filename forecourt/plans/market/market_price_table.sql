-- uses: rated_cars
SELECT
    CASE grouping(car.brand, car.model, car.year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'model' WHEN 3 THEN 'brand' ELSE 'all'
    END AS level,
    coalesce(car.brand, '*') AS brand,
    coalesce(car.model, '*') AS model,
    coalesce(car.year::VARCHAR, '*') AS year,
    count(*) AS n_listings,
    quantile_cont(price_mad, 0.25) AS p25,
    quantile_cont(price_mad, 0.5) AS median,
    quantile_cont(price_mad, 0.75) AS p75,
    avg(mileage_km) AS mean_mileage_km
FROM rated_cars car
GROUP BY ROLLUP (car.brand, car.model, car.year)
HAVING count(*) > 0
