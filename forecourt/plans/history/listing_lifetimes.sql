-- uses: visit_cards, select_published_ads
WITH sightings AS (
    SELECT listing_id, fetched_at, true AS is_card FROM visit_cards
    UNION ALL
    SELECT listing_id, fetched_at, false FROM select_published_ads JOIN detail_pages USING (path)
), dated AS (
    SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS day FROM sightings WHERE listing_id <> ''
)
SELECT
    listing_id,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    count(*) FILTER (is_card) AS n_cards,
    count(*) FILTER (NOT is_card) AS n_pages,
    count(DISTINCT day)::INTEGER AS days_seen,
    (max(day) - min(day))::INTEGER AS span_days,
    coalesce(max(gap), 0)::INTEGER AS longest_gap_days
FROM (SELECT *, day - lag(day) OVER (PARTITION BY listing_id ORDER BY day) AS gap FROM dated)
GROUP BY listing_id
