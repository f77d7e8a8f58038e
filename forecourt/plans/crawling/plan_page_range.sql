WITH pages AS (
    SELECT *, unnest(generate_series(coalesce(first_page, 1), coalesce(last_page, 10))) AS search_page FROM searches
)
SELECT
    search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY search_page) AS visit_no,
    search_page,
    replace(url_template, '{page}', search_page::VARCHAR) AS url,
    sha256(url)[:16] AS cache_key
FROM pages
