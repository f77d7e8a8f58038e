-- uses: ingest_search_visits
SELECT count(*) AS unique_listings, count(price_mad) AS with_price FROM ingest_search_visits
