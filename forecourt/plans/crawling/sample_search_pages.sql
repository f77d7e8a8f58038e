-- uses: plan_page_range
WITH drawn AS (
    SELECT
        search_id,
        row_number() OVER (PARTITION BY search_id ORDER BY sha256('42:' || search_page)) AS visit_no,
        search_page,
        url
    FROM plan_page_range
)
SELECT drawn.* FROM drawn JOIN searches USING (search_id) WHERE visit_no <= coalesce(sample_size, 900)
