-- The valid payload, if any, of every different page in any table.
WITH pages AS (
    SELECT html FROM page_cache UNION SELECT html FROM responses
    UNION SELECT html FROM search_visits UNION SELECT html FROM detail_pages
), scripts AS (
    SELECT html, regexp_extract([
        element FOR element IN regexp_extract_all(html, '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)')
        IF regexp_matches(
            element, '^<(?i:script)[^>]*\s(?i:id)\s*=\s*("__NEXT_DATA__"|''__NEXT_DATA__''|__NEXT_DATA__[\s>])')
    ][1], '(?is)^[^>]*>(.*?)(?:</script\s*>)?$', 1) AS script
    FROM pages
)
SELECT html, CASE WHEN json_valid(script) THEN script END AS payload FROM scripts
