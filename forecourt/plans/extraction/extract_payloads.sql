-- uses: page_payloads
SELECT
    cache_key,
    CASE
        WHEN payload IS NULL THEN 'unusable'
        WHEN json_type(payload, '$.props.pageProps.componentProps.ads.ads') = 'ARRAY' THEN 'search'
        WHEN json_type(payload, '$.props.pageProps.apolloState') = 'OBJECT' THEN 'detail'
        ELSE 'other'
    END AS kind,
    payload
FROM page_cache JOIN page_payloads USING (html)
