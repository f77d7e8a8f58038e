SELECT url, discovered, (row_number() OVER (ORDER BY discovered NULLS FIRST, url))::INTEGER AS position
FROM seen_urls
WHERE NOT fetched
QUALIFY position <= 1000
