WITH documents AS (
    SELECT 'listings' AS table_name, to_json(listings) AS document FROM listings
    UNION ALL
    SELECT 'search_listings', to_json(search_listings) FROM search_listings
), cells AS (
    SELECT
        table_name,
        unnest(json_keys(document)) AS column_name,
        unnest(json_extract(document, '$.*'))::VARCHAR AS cell
    FROM documents
), names AS (
    SELECT 'listings' AS table_name, column_name FROM (DESCRIBE listings)
    UNION ALL
    SELECT 'search_listings', column_name FROM (DESCRIBE search_listings)
)
SELECT
    table_name,
    column_name,
    count(cell) AS n_rows,
    count(*) FILTER (cell = 'null') AS n_null,
    count(*) FILTER (cell IN ('""', '[]')) AS n_empty,
    count(DISTINCT nullif(cell, 'null')) AS n_distinct,
    (n_rows - n_null - n_empty) / nullif(n_rows, 0) AS filled_share
FROM names LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
