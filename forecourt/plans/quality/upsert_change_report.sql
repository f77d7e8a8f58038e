-- uses: latest_ad_pages
WITH pairs AS (
    SELECT
        listing_id,
        n_pages,
        stored.listing_id IS NULL AS is_new,
        to_json(stored) AS before,
        to_json(latest) AS after
    FROM latest_ad_pages latest LEFT JOIN listings stored USING (listing_id)
), compared AS (
    SELECT *, list_sort([name FOR name IN json_keys(before) IF NOT is_new AND name NOT IN ('url', 'scraped_at')
        AND (before ->> name) IS DISTINCT FROM (after ->> name)]) AS changed_columns
    FROM pairs
)
SELECT
    listing_id,
    n_pages,
    CASE WHEN is_new THEN 'inserted' WHEN len(changed_columns) > 0 THEN 'changed' ELSE 'unchanged' END AS action,
    changed_columns,
    len([name FOR name IN changed_columns IF (after ->> name) IS NULL])::INTEGER AS n_erased
FROM compared
