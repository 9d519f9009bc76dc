SELECT * FROM product_records WHERE {{gate_fault}} IS NULL
