-- uses: page_ads, phone_rule
WITH texts AS (
    SELECT
        path,
        [CASE WHEN json_type(ad, name) NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN nullif(ad ->> name, '') END
            FOR name IN ['title', 'description']] AS raw
    FROM detail_pages JOIN page_ads USING (html)
    WHERE ad IS NOT NULL
)
SELECT
    path,
    regexp_replace(raw[1], (FROM phone_rule), '[PHONE]', 'g') AS title,
    regexp_replace(raw[2], (FROM phone_rule), '[PHONE]', 'g') AS description,
    len(regexp_extract_all(concat(raw[1], '|', raw[2]), (FROM phone_rule)))::INTEGER AS n_phones
FROM texts
