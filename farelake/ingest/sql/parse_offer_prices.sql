SELECT snapshot_id, offer_no, offer.price AS price_text, price FROM offers
