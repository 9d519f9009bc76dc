SELECT payload_id, price, sale_price FROM {{priced_cards_of(FROM payloads)}}
