-- Lines that occur more than once, with copies and distinct files.
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, count(*) AS n_copies, count(DISTINCT source_file) AS n_files
FROM user_purchase GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country HAVING count(*) > 1
