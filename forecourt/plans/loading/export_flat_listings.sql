SELECT * REPLACE (
    replace(strftime(scraped_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS scraped_at,
    is_premium::INTEGER AS is_premium,
    is_urgent::INTEGER AS is_urgent,
    CASE WHEN len(equipment) > 0 THEN
        '[' || array_to_string([coalesce(to_json(item)::VARCHAR, 'null') FOR item IN equipment], ', ') || ']'
    END AS equipment,
    concat('[', array_to_string([coalesce(to_json(item)::VARCHAR, 'null') FOR item IN parse_errors], ', '), ']')
        AS parse_errors
)
FROM listings
