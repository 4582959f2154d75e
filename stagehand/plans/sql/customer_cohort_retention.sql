-- Customers by month of first purchase and the share active in each later month.
WITH lines AS (
  SELECT CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS ts,
         CASE WHEN regexp_full_match(regexp_replace(trim(customer_id), '\.0$', ''), '[+-]?\d+') THEN TRY_CAST(regexp_replace(trim(customer_id), '\.0$', '') AS BIGINT) END AS customer
  FROM user_purchase
  WHERE NOT starts_with(invoice_no, 'C') AND regexp_full_match(quantity, '[+-]?\d+') AND regexp_full_match(unit_price, '[+-]?(\d+\.?\d*|\.\d+)')
), active AS (SELECT DISTINCT customer, date_trunc('month', ts) AS m FROM lines WHERE ts IS NOT NULL AND customer IS NOT NULL),
first AS (SELECT customer, min(m) AS cohort FROM active GROUP BY customer),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since,
       cohort_size, count(*) AS active_customers, count(*) / cohort_size AS retention
FROM active JOIN first USING (customer) JOIN sizes USING (cohort)
GROUP BY cohort, m, cohort_size
