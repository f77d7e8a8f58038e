-- uses: sample_search_pages, update_page_cache, card_listings
WITH visits AS (
    SELECT search_id, visit_no, search_page, html
    FROM sample_search_pages LEFT JOIN update_page_cache ON cache_key = sha256(url)[:16]
), cards AS (
    SELECT
        search_id,
        visit_no,
        listing_id NOT IN (SELECT listing_id FROM search_listings)
            AND row_number() OVER (PARTITION BY listing_id ORDER BY search_id, visit_no) = 1 AS is_new
    FROM visits JOIN card_listings USING (html)
), counts AS (
    SELECT search_id, visit_no, count(*) AS n, count(*) FILTER (is_new) AS n_new FROM cards GROUP BY ALL
)
SELECT
    search_id,
    visit_no,
    search_page,
    coalesce(n, 0) AS n_listings,
    CASE WHEN html IS NULL THEN 'failed' WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS status,
    CASE WHEN html IS NOT NULL THEN sum(n_listings) OVER (PARTITION BY search_id ORDER BY visit_no) END::BIGINT AS seen,
    CASE WHEN html IS NOT NULL THEN
        (SELECT count(*) FROM search_listings) + sum(coalesce(n_new, 0)) OVER (ORDER BY search_id, visit_no)
    END::BIGINT AS unique_listings
FROM visits LEFT JOIN counts USING (search_id, visit_no)
