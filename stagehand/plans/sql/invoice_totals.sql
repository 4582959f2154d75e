-- One row per invoice over distinct lines.
WITH lines AS (
  SELECT *, CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS ts, CASE WHEN regexp_full_match(quantity, '[+-]?\d+') THEN TRY_CAST(quantity AS BIGINT) END AS qty, CASE WHEN regexp_full_match(unit_price, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(unit_price AS DECIMAL(18,6)) END AS price,
         CASE WHEN regexp_full_match(regexp_replace(trim(customer_id), '\.0$', ''), '[+-]?\d+') THEN TRY_CAST(regexp_replace(trim(customer_id), '\.0$', '') AS BIGINT) END AS customer
  FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country FROM user_purchase)
)
SELECT invoice_no, count(*) AS n_lines,
       count(*) FILTER (WHERE qty IS NOT NULL AND price IS NOT NULL) AS n_valid,
       CAST(coalesce(sum(qty) FILTER (WHERE qty IS NOT NULL AND price IS NOT NULL), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(CAST(qty AS DECIMAL(18,0)) * price) FILTER (WHERE qty IS NOT NULL AND price IS NOT NULL), 0) AS DECIMAL(38,4)) AS amount,
       starts_with(invoice_no, 'C') AS is_cancelled
FROM lines GROUP BY invoice_no
