-- uses: unknown_urls
WITH batches AS (
    SELECT
        batch_seq,
        count(*) AS offered,
        count(DISTINCT url) AS distinct_urls,
        (SELECT count(*) FROM unknown_urls WHERE unknown_urls.batch_seq = found_urls.batch_seq) AS added
    FROM found_urls
    GROUP BY batch_seq
)
SELECT *, ((SELECT count(*) FROM seen_urls) + sum(added) OVER (ORDER BY batch_seq))::BIGINT AS urls_known FROM batches
