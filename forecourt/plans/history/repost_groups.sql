-- uses: visit_cards
WITH RECURSIVE images AS (
    SELECT DISTINCT listing_id, unnest(json_extract(card, '$.images[*]')) AS photo
    FROM visit_cards
    WHERE listing_id <> ''
), photos AS (
    SELECT * FROM images
    WHERE json_type(photo) = 'VARCHAR' AND (photo ->> '$') <> ''
    QUALIFY count(*) OVER (PARTITION BY photo) <= 10
), links AS (
    SELECT DISTINCT one.listing_id AS source, other.listing_id AS target FROM photos one JOIN photos other USING (photo)
), reachable(listing_id, member) AS (
    SELECT listing_id, listing_id FROM visit_cards WHERE listing_id <> ''
    UNION
    SELECT listing_id, target FROM reachable JOIN links ON source = member
)
SELECT listing_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY listing_id
