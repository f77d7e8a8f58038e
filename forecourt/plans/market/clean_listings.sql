WITH tidy AS (
    SELECT
        listing_id, price_mad, equipment,
        round(CASE WHEN mileage_raw < 1000 THEN mileage_raw * 1000 ELSE mileage_raw END) AS km,
        nullif(trim(regexp_replace(columns(['brand', 'model', 'year', 'fuel', 'transmission', 'doors', 'fiscal_power',
            'condition', 'origin', 'first_owner', 'city', 'seller_type', 'list_time']),
            '[\s\v\x{85}\p{Z}]+', ' ', 'g')), '')
    FROM listings
)
SELECT
    listing_id,
    CASE WHEN price_mad BETWEEN 5000 AND 5000000 THEN price_mad END AS price_mad,
    lower(brand) AS brand,
    lower(model) AS model,
    CASE WHEN regexp_full_match(year, '(19|20)[0-9]{2}|2100') THEN year::INTEGER END AS year,
    CASE WHEN km BETWEEN 0 AND 2000000 THEN km::BIGINT END AS mileage_km,
    lower(fuel) AS fuel,
    lower(transmission) AS transmission,
    CASE WHEN regexp_full_match(doors, '[0-9]') THEN doors::INTEGER END AS doors,
    CASE WHEN regexp_full_match(fiscal_power, '(?i)[0-9]{1,2} cv') THEN fiscal_power[:-4]::INTEGER END AS fiscal_power,
    lower(condition) AS condition,
    lower(origin) AS origin,
    CASE lower(first_owner) WHEN 'oui' THEN true WHEN 'non' THEN false END AS first_owner,
    lower(city) AS city,
    lower(seller_type) AS seller_type,
    CASE WHEN regexp_full_match(list_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN try_cast(list_time AS TIMESTAMPTZ) END AS listed_at,
    list_sort(list_distinct(coalesce(equipment, []))) AS equipment
FROM tidy
