-- The listing row of every different ad page, without the URL.
-- uses: page_ads, phone_rule
WITH lists AS (
    SELECT
        *,
        json_extract(ad, '$.params.primary[*]') || json_extract(ad, '$.params.secondary[*]') AS entries,
        [[entry FOR entry IN entries IF (entry ->> 'id') = name][-1] FOR name IN ['mileage_exact', 'brand', 'model',
            'regdate', 'fuel', 'bv', 'doors', 'pfiscale', 'auto_condition', 'v_origin', 'first_owner']] AS latest,
        [CASE
            WHEN json_type(node, '__ref') = 'VARCHAR' THEN entities[node ->> '__ref']
            WHEN NOT json_exists(node, '__ref') THEN node
        END -> 'name' FOR node IN json_extract(ad, ['$.location.city', '$.location.area'])] AS places,
        [CASE WHEN json_type(extra, 'id') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN extra ->> 'id' END
            FOR extra IN json_extract(ad, '$.params.extra[*]')
            IF (extra -> 'booleanValue')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')] AS ticked
    FROM page_ads
    WHERE ad IS NOT NULL
), fields AS (
    SELECT
        *,
        [entry -> if((entry ->> 'textValue') IS NULL, 'numericValue', 'textValue') FOR entry IN latest] AS raw_params,
        [CASE WHEN json_type(item) NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN item ->> '$' END
            FOR item IN raw_params || [latest[1] -> 'unit']] AS params,
        [CASE WHEN json_type(item) NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN item ->> '$' END FOR item IN
            json_extract(ad, ['$.title', '$.description', '$.price.withCurrency', '$.sellerType', '$.listTime'])
            || places
        ] AS texts,
        [CASE (ad -> name)::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
            FOR name IN ['isPremium', 'isUrgent']] AS flags
    FROM lists
)
SELECT
    html, listing_id, NULL::VARCHAR AS url,
    TIMESTAMPTZ '2025-05-10 00:00:00+00' AS scraped_at,
    texts[1] AS title,
    regexp_replace(nullif(texts[2], ''), (FROM phone_rule), '[PHONE]', 'g') AS description,
    try_cast(trunc(try_cast(ad ->> '$.price.withoutCurrency' AS DECIMAL(38, 9))) AS BIGINT) AS price_mad,
    texts[3] AS price_text, params[2] AS brand, params[3] AS model, params[4] AS year,
    try_cast(params[1] AS DOUBLE) AS mileage_raw, params[12] AS mileage_unit,
    params[5] AS fuel, params[6] AS transmission, params[7] AS doors, params[8] AS fiscal_power,
    params[9] AS condition, params[10] AS origin, params[11] AS first_owner,
    texts[6] AS city, texts[7] AS area, texts[4] AS seller_type,
    try_cast(trunc(try_cast(ad ->> '$.seller.numberOfActiveAds' AS DECIMAL(38, 9))) AS BIGINT) AS seller_active_ads,
    flags[1] AS is_premium, flags[2] AS is_urgent, texts[5] AS list_time,
    CASE
        WHEN json_array_length(ad, '$.media.images') > 0 THEN json_array_length(ad, '$.media.images')
        WHEN (ad -> '$.media.defaultImage')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 1
        ELSE 0
    END::BIGINT AS n_photos,
    CASE WHEN len(ticked) > 0 THEN ticked END AS equipment,
    CASE WHEN (ad ->> '$.price.withoutCurrency') IS NULL THEN ['no_price'] ELSE [] END
        || CASE WHEN (raw_params[1] ->> '$') IS NULL THEN ['no_mileage'] ELSE [] END AS parse_errors
FROM fields
