SELECT
    (SELECT count(*) FROM listings) AS listings,
    (SELECT count(price_mad) FROM listings) AS with_price,
    count(*) AS urls_known,
    count(*) FILTER (NOT fetched) AS urls_pending
FROM seen_urls
