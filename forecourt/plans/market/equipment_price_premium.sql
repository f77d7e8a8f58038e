-- uses: rated_cars
WITH residuals AS (
    SELECT equipment, ln(price_mad) - avg(ln(price_mad)) OVER peers AS residual
    FROM rated_cars
    WINDOW peers AS (PARTITION BY brand, model, year)
    QUALIFY count(*) OVER peers >= 2
), options AS (
    SELECT option_id, count(*) AS n_with, avg(residual) AS mean_with
    FROM (SELECT unnest(equipment) AS option_id, residual FROM residuals)
    GROUP BY option_id
)
SELECT
    option_id,
    n_with,
    (SELECT count(*) FROM residuals WHERE NOT list_contains(equipment, option_id)) AS n_without,
    exp(mean_with - (SELECT avg(residual) FROM residuals WHERE NOT list_contains(equipment, option_id))) AS price_factor
FROM options
