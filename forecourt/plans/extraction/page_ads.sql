-- The entities, ad query and ad of every different page.
-- uses: page_payloads
WITH states AS (
    SELECT html, try_cast(json_extract(payload, '$.props.pageProps.apolloState') AS MAP(VARCHAR, JSON)) AS entities
    FROM page_payloads
), queries AS (
    SELECT
        *,
        [name FOR name IN json_keys(entities['ROOT_QUERY']) IF contains(name, 'getPublishedAd')][1] AS query_key,
        try_cast(entities['ROOT_QUERY'] AS MAP(VARCHAR, JSON))[query_key] -> 'ad' AS node
    FROM states
), resolved AS (
    SELECT *, CASE
        WHEN json_type(node, '__ref') = 'VARCHAR' THEN entities[node ->> '__ref']
        WHEN NOT json_exists(node, '__ref') THEN node
    END AS found
    FROM queries
)
SELECT
    html,
    entities,
    query_key,
    CASE WHEN len(json_keys(found)) > 0 THEN found END AS ad,
    CASE WHEN len(json_keys(found)) > 0 THEN coalesce([found ->> name FOR name IN ['listId', 'adId']
        IF (found -> name)::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')][1], '') END AS listing_id
FROM resolved
