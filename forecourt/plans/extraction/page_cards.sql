-- The cards of every different page.
-- uses: page_payloads
WITH lists AS (
    SELECT html, json_extract(payload, '$.props.pageProps.componentProps.ads.ads[*]') AS items FROM page_payloads
), cards AS (
    SELECT html, (generate_subscripts(items, 1) - 1)::INTEGER AS item_pos, unnest(items) AS card FROM lists
)
SELECT
    *,
    [name FOR name IN ['listId', 'id']
        IF (card -> name)::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')][1] AS id_field,
    coalesce(card ->> id_field, '') AS listing_id,
    json_extract(card, '$.params.secondary[*]') AS entries
FROM cards
WHERE json_type(card) = 'OBJECT'
