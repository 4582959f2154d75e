-- Rows whose customer id is neither NULL nor ''.
SELECT * FROM user_purchase WHERE customer_id IS NOT NULL AND customer_id <> ''
