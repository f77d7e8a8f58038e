-- uses: visit_cards
SELECT visit_seq, item_pos, listing_id, id_field FROM visit_cards
