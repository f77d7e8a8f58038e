-- The listing rows of every different search page, without the page number.
-- uses: page_cards, mileage_entries
WITH mileage AS (
    SELECT
        html,
        item_pos,
        last(mileage_km ORDER BY entry_pos) AS mileage_km,
        last(mileage_text ORDER BY entry_pos) AS mileage_text,
        list('bad_mileage') FILTER (mileage_km IS NULL) AS tags
    FROM mileage_entries
    GROUP BY ALL
), fields AS (
    SELECT
        *,
        [CASE WHEN json_type(item) NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN item ->> '$' END FOR item IN
            json_extract(card, ['$.href', '$.subject', '$.location', '$.cityId', '$.areaId',
                '$.seller.type', '$.date', '$.category.id'])
            || [[entry FOR entry IN entries IF (entry ->> 'key') = name][-1] -> 'value'
                FOR name IN ['regdate', 'bv', 'fuel']]
        ] AS texts,
        [CASE (card -> name)::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
            FOR name IN ['isShop', 'isPremium', 'isUrgent', 'isHighlighted', 'isCarChecked']] AS flags
    FROM page_cards
    WHERE listing_id <> ''
)
SELECT
    html, item_pos, listing_id,
    coalesce(texts[1], '') AS url,
    TIMESTAMPTZ '2025-05-10 00:00:00+00' AS scraped_at,
    NULL::BIGINT AS search_page,
    texts[2] AS title,
    try_cast(trunc(try_cast(card ->> '$.price.value' AS DECIMAL(38, 9))) AS BIGINT) AS price_mad,
    texts[9] AS year, mileage_km, mileage_text, texts[10] AS transmission, texts[11] AS fuel,
    texts[3] AS city, texts[4] AS city_id, texts[5] AS area_id, texts[6] AS seller_type,
    flags[1] AS is_shop, flags[2] AS is_premium, flags[3] AS is_urgent,
    flags[4] AS is_highlighted, flags[5] AS is_car_checked,
    coalesce(json_array_length(card, 'images'), 0)::BIGINT AS n_photos,
    texts[7] AS date_text, texts[8] AS category_id,
    list_concat(CASE WHEN (card ->> '$.price.value') IS NULL THEN ['no_price'] ELSE [] END, tags) AS parse_errors
FROM fields LEFT JOIN mileage USING (html, item_pos)
