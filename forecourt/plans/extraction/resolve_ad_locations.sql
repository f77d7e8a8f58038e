-- uses: page_ads, ad_listings
WITH ways AS (
    SELECT html, [
        CASE
            WHEN json_type(node, '__ref') = 'VARCHAR' AND map_contains(entities, node ->> '__ref') THEN 'pointer'
            WHEN json_exists(node, '__ref') THEN 'dangling'
            WHEN len(json_keys(node)) > 0 THEN 'inline'
            ELSE 'absent'
        END FOR node IN json_extract(ad, ['$.location.city', '$.location.area'])] AS via
    FROM page_ads
)
SELECT path, city, via[1] AS city_via, area, via[2] AS area_via
FROM detail_pages JOIN ad_listings USING (html) JOIN ways USING (html)
