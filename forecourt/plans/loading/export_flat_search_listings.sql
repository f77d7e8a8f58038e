SELECT * REPLACE (
    replace(strftime(scraped_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS scraped_at,
    is_shop::INTEGER AS is_shop,
    is_premium::INTEGER AS is_premium,
    is_urgent::INTEGER AS is_urgent,
    is_highlighted::INTEGER AS is_highlighted,
    is_car_checked::INTEGER AS is_car_checked,
    concat('[', array_to_string([coalesce(to_json(item)::VARCHAR, 'null') FOR item IN parse_errors], ', '), ']')
        AS parse_errors
)
FROM search_listings
