-- Rows with no NULL among the eight business fields.
SELECT * FROM user_purchase WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
