-- uses: search_page_listings, detail_page_listings
WITH tags(source, tag) AS (
    VALUES ('search', 'no_price'), ('search', 'bad_mileage'), ('detail', 'no_price'), ('detail', 'no_mileage')
), parsed AS (
    SELECT 'search' AS source, parse_errors FROM search_page_listings
    UNION ALL
    SELECT 'detail', parse_errors FROM detail_page_listings
)
SELECT
    source,
    tag,
    count(parse_errors) AS n_rows,
    count(*) FILTER (list_contains(parse_errors, tag)) AS tagged_rows,
    coalesce(sum(len([found FOR found IN parse_errors IF found = tag])), 0)::BIGINT AS n_tags,
    tagged_rows / nullif(n_rows, 0) AS share
FROM tags LEFT JOIN parsed USING (source)
GROUP BY source, tag
