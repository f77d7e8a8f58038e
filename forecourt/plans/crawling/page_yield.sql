-- uses: visit_cards
SELECT
    visit_seq,
    run_id,
    search_page,
    coalesce(n, 0) AS n_listings,
    CASE WHEN html IS NULL THEN 'failed' WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM search_visits)
LEFT JOIN (SELECT visit_seq, count(*) AS n FROM visit_cards WHERE listing_id <> '' GROUP BY ALL) USING (visit_seq)
