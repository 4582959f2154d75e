-- Ten products with the largest quantity sold over distinct non-cancelled lines.
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, stock_code) AS INTEGER) AS rank, stock_code, total_quantity
FROM (
  SELECT stock_code, CAST(sum(CASE WHEN regexp_full_match(quantity, '[+-]?\d+') THEN TRY_CAST(quantity AS BIGINT) END) AS BIGINT) AS total_quantity
  FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country FROM user_purchase)
  WHERE NOT starts_with(invoice_no, 'C') AND regexp_full_match(quantity, '[+-]?\d+')
  GROUP BY stock_code
)
ORDER BY total_quantity DESC, stock_code LIMIT 10
