-- uses: visit_cards, page_ads
WITH records AS (
    SELECT 'search' AS source, fetched_at, json_extract(card, '$.params.secondary[*].key') AS names
    FROM visit_cards
    WHERE listing_id <> ''
    UNION ALL
    SELECT
        'detail',
        fetched_at,
        json_extract(ad, '$.params.primary[*].id') || json_extract(ad, '$.params.secondary[*].id')
    FROM detail_pages JOIN page_ads USING (html)
    WHERE ad IS NOT NULL
), weekly AS (
    SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC')::DATE AS week FROM records
), carried AS (
    SELECT
        source, week, all_records,
        unnest(list_distinct([name ->> '$' FOR name IN names IF json_type(name) = 'VARCHAR'])) AS attribute
    FROM (SELECT *, count(*) OVER (PARTITION BY source, week) AS all_records FROM weekly)
)
SELECT
    source,
    week,
    attribute,
    count(*) AS n_records,
    count(*) / all_records AS share,
    attribute IN ('regdate', 'mileage_exact', 'bv', 'fuel') OR source = 'detail'
        AND attribute IN ('brand', 'model', 'doors', 'pfiscale', 'auto_condition', 'v_origin', 'first_owner')
        AS is_mapped
FROM carried
GROUP BY source, week, attribute, all_records
