-- The cards of every visit, with the visit's columns.
-- uses: page_cards
SELECT * EXCLUDE (html) FROM (SELECT DISTINCT * FROM search_visits) JOIN page_cards USING (html)
