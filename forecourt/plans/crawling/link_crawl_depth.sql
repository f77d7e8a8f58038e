-- uses: start_urls
WITH RECURSIVE targets AS (
    SELECT url, unnest(regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)', '', 'g'),
        '(?i)<a\s(?:[^>]*\s)?href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)[^>]*>', 1)) AS href
    FROM detail_pages
), links AS (
    SELECT DISTINCT url AS source, split_part(replace(trim(href, '"'''), '&amp;', '&'), '#', 1) AS target
    FROM targets
    WHERE regexp_matches(target, '^https?://')
), reached(url, depth) USING KEY (url) AS (
    SELECT DISTINCT url, 0 FROM start_urls
    UNION ALL
    SELECT DISTINCT target, depth + 1
    FROM reached JOIN links ON source = url
    WHERE target NOT IN (SELECT url FROM recurring.reached)
)
SELECT url, depth, url IN (SELECT url FROM detail_pages WHERE url IS NOT NULL AND html IS NOT NULL) AS has_page
FROM reached
