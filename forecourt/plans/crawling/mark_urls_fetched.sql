-- uses: first_downloads
SELECT url, discovered, fetched OR url IN (SELECT url FROM first_downloads) AS fetched FROM seen_urls
