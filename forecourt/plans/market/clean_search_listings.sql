WITH tidy AS (
    SELECT
        listing_id, price_mad, mileage_km, scraped_at,
        nullif(lower(trim(regexp_replace(
            columns(['year', 'fuel', 'transmission', 'city', 'date_text']), '[\s\v\x{85}\p{Z}]+', ' ', 'g'))), '')
    FROM search_listings
), units(unit, minutes) AS (
    VALUES ('minute', 1), ('heure', 60), ('jour', 1440), ('mois', 43200), ('an', 525600)
)
SELECT
    listing_id,
    CASE WHEN price_mad BETWEEN 5000 AND 5000000 THEN price_mad END AS price_mad,
    CASE WHEN regexp_full_match(year, '(19|20)[0-9]{2}|2100') THEN year::INTEGER END AS year,
    CASE WHEN mileage_km BETWEEN 0 AND 2000000 THEN mileage_km END AS mileage_km,
    fuel,
    transmission,
    city,
    CASE
        WHEN date_text = 'à l''instant' THEN scraped_at
        WHEN unit IS NOT NULL THEN scraped_at - to_minutes(split_part(date_text, ' ', 4)::BIGINT * minutes)
    END AS posted_at
FROM tidy LEFT JOIN units ON regexp_extract(date_text, '^il y a [0-9]{1,3} (\w+)$', 1) IN (unit, unit || 's')
