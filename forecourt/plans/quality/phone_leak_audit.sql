-- uses: phone_rule
WITH texts(table_name, listing_id, column_name, text) AS (
    SELECT 'listings', listing_id, 'title', title FROM listings
    UNION ALL
    SELECT 'listings', listing_id, 'description', description FROM listings
    UNION ALL
    SELECT 'search_listings', listing_id, 'title', title FROM search_listings
)
SELECT
    * EXCLUDE (text),
    len(regexp_extract_all(text, (FROM phone_rule)))::INTEGER AS n_phones,
    regexp_replace(text, (FROM phone_rule), '[PHONE]', 'g') AS redacted
FROM texts
WHERE regexp_matches(text, (FROM phone_rule))
