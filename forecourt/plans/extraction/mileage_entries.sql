-- The mileage entries on the identified cards of every different page, and their readings.
-- uses: page_cards
WITH entries AS (
    SELECT html, item_pos, (generate_subscripts(entries, 1) - 1)::INTEGER AS entry_pos, unnest(entries) AS entry
    FROM page_cards
    WHERE listing_id <> ''
)
SELECT
    html,
    item_pos,
    entry_pos,
    CASE WHEN json_type(entry, 'fullValue') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN entry ->> 'fullValue' END
        AS mileage_text,
    try_cast(regexp_replace(
        translate(
            regexp_extract(mileage_text, '(?i)([\p{Nd}\s\p{Z}.,]+)km', 1),
            '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'),
        '[^0-9]', '', 'g') AS BIGINT) AS mileage_km
FROM entries
WHERE (entry ->> 'key') = 'mileage_exact'
