-- Per known customer over distinct lines with a whole quantity and a decimal price.
WITH lines AS (
  SELECT *, CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS ts, CASE WHEN regexp_full_match(quantity, '[+-]?\d+') THEN TRY_CAST(quantity AS BIGINT) END AS qty, CASE WHEN regexp_full_match(unit_price, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(unit_price AS DECIMAL(18,6)) END AS price,
         CASE WHEN regexp_full_match(regexp_replace(trim(customer_id), '\.0$', ''), '[+-]?\d+') THEN TRY_CAST(regexp_replace(trim(customer_id), '\.0$', '') AS BIGINT) END AS customer
  FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country FROM user_purchase)
)
SELECT customer AS customer_id,
       count(DISTINCT invoice_no) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS n_invoices,
       count(*) AS n_lines,
       CAST(sum(qty) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(qty AS DECIMAL(18,0)) * price) AS DECIMAL(38,4)) AS amount_spent,
       min(ts) AS first_purchase, max(ts) AS last_purchase
FROM lines WHERE customer IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL
GROUP BY customer
