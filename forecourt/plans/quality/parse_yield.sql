-- uses: select_published_ads
SELECT
    count(*) AS pages,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome <> 'rejected') AS parsed,
    count(*) FILTER (outcome = 'identified') AS stored,
    count(DISTINCT listing_id) FILTER (outcome = 'identified') AS unique_listings
FROM select_published_ads
