-- Each line as often as in the file holding it most often, carrying the earliest such file.
WITH per_file AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, source_file, count(*) AS c, min(landed_at) AS landed
  FROM user_purchase GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, source_file
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country ORDER BY c DESC, landed, source_file) AS r FROM per_file
)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, source_file, landed AS landed_at FROM ranked, range(c) WHERE r = 1
