-- uses: card_listings
SELECT visit.visit_seq, card.* EXCLUDE (html) REPLACE (visit.search_page AS search_page)
FROM (SELECT DISTINCT * FROM search_visits) visit JOIN card_listings card USING (html)
