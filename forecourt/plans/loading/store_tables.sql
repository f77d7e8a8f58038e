WITH stored AS (
    SELECT 'listings' AS table_name, listing_id AS key, json_extract(to_json(listings), '$.*') AS cells FROM listings
    UNION ALL
    SELECT 'search_listings', listing_id, json_extract(to_json(search_listings), '$.*') FROM search_listings
    UNION ALL
    SELECT 'seen_urls', url, json_extract(to_json(seen_urls), '$.*') FROM seen_urls
)
SELECT
    table_name,
    0::BIGINT AS rows_before,
    count(key) AS n_rows,
    count(DISTINCT key) AS n_keys,
    n_columns,
    coalesce(sum(len([cell FOR cell IN cells IF json_type(cell) = 'NULL'])), 0)::BIGINT AS null_cells
FROM (VALUES ('listings', 29), ('search_listings', 24), ('seen_urls', 3)) shapes(table_name, n_columns)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
