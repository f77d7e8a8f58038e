-- uses: visit_cards
WITH runs AS (
    SELECT
        search_id,
        run_id,
        min(fetched_at) AS started_at,
        count(DISTINCT visit_seq) FILTER (html IS NULL) AS failed_visits
    FROM search_visits
    GROUP BY ALL
), members AS (
    SELECT search_id, run_id, list(DISTINCT listing_id) AS ids FROM visit_cards WHERE listing_id <> '' GROUP BY ALL
), pairs AS (
    SELECT
        *,
        coalesce(ids, []) AS present,
        coalesce(lag(ids) OVER in_time, []) AS earlier,
        lag(run_id) OVER in_time AS previous_run_id
    FROM runs LEFT JOIN members USING (search_id, run_id)
    WINDOW in_time AS (PARTITION BY search_id ORDER BY started_at, run_id)
)
SELECT
    search_id,
    run_id,
    previous_run_id,
    len(present) AS n_listings,
    len(list_intersect(present, earlier)) AS n_kept,
    n_listings - n_kept AS n_new,
    len(earlier) - n_kept AS n_gone,
    failed_visits
FROM pairs
