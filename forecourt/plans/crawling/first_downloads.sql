-- The first successful response of every URL.
SELECT DISTINCT ON (url) sha256(url)[:16] AS cache_key, url, response_seq, fetched_at AS saved_at, html
FROM responses
WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL
ORDER BY response_seq
