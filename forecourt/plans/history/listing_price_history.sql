-- uses: card_sightings
WITH starts AS (
    SELECT *, row_number() OVER in_time AS place, count(*) OVER (PARTITION BY listing_id) AS total
    FROM card_sightings
    WHERE price_mad IS NOT NULL
    WINDOW in_time AS (PARTITION BY listing_id ORDER BY fetched_at, visit_seq, item_pos)
    QUALIFY price_mad IS DISTINCT FROM lag(price_mad) OVER in_time
)
SELECT
    listing_id,
    (row_number() OVER in_time)::INTEGER AS version,
    price_mad,
    fetched_at AS valid_from,
    lead(fetched_at) OVER in_time AS valid_to,
    coalesce(lead(place) OVER in_time, total + 1) - place AS n_sightings,
    price_mad - lag(price_mad) OVER in_time AS change_mad
FROM starts
WINDOW in_time AS (PARTITION BY listing_id ORDER BY place)
