-- The URLs in the start lists, numbered within their file.
WITH files AS (
    SELECT file_name, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM url_lists
), stripped AS (
    SELECT
        file_name,
        generate_subscripts(lines, 1) AS line_no,
        regexp_replace(split_part(unnest(lines), '#', 1), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS url
    FROM files
)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INTEGER AS url_no, url
FROM stripped
WHERE url <> ''
