-- uses: mileage_entries
SELECT visit_seq, item_pos, entry_pos, mileage_text, mileage_km
FROM (SELECT DISTINCT * FROM search_visits) JOIN mileage_entries USING (html)
