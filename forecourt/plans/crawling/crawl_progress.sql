-- uses: visit_cards, page_yield
SELECT
    visit_seq,
    run_id,
    row_number() OVER run AS visit_no,
    search_page,
    CASE WHEN status <> 'failed' THEN page.n_listings END AS n_listings,
    CASE WHEN status <> 'failed' THEN sum(page.n_listings) OVER run END::BIGINT AS seen,
    CASE WHEN status <> 'failed' THEN (SELECT count(*) FROM search_listings) + (
        SELECT count(DISTINCT listing_id)
        FROM visit_cards card ANTI JOIN search_listings USING (listing_id)
        WHERE listing_id <> '' AND card.visit_seq <= page.visit_seq
    ) END AS unique_listings
FROM page_yield page
WINDOW run AS (PARTITION BY run_id ORDER BY visit_seq)
