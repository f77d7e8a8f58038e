-- uses: visit_cards, page_yield
SELECT run_id, visit_seq, search_page, item_pos, listing_id
FROM visit_cards card
WHERE listing_id <> '' AND NOT EXISTS (
    FROM page_yield page WHERE status = 'empty' AND page.run_id = card.run_id AND page.visit_seq < card.visit_seq
)
