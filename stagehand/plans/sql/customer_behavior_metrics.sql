-- Spending next to review activity, one row per customer on either side.
WITH lines AS (
  SELECT *, CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS ts, CASE WHEN regexp_full_match(quantity, '[+-]?\d+') THEN TRY_CAST(quantity AS BIGINT) END AS qty, CASE WHEN regexp_full_match(unit_price, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(unit_price AS DECIMAL(18,6)) END AS price,
         CASE WHEN regexp_full_match(regexp_replace(trim(customer_id), '\.0$', ''), '[+-]?\d+') THEN TRY_CAST(regexp_replace(trim(customer_id), '\.0$', '') AS BIGINT) END AS customer
  FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country FROM user_purchase)
), spend AS (
  SELECT customer AS customer_id, CAST(sum(CAST(qty AS DECIMAL(18,0)) * price) AS DECIMAL(38,4)) AS amount_spent
  FROM lines WHERE customer IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL GROUP BY customer
), rev AS (
  SELECT cid AS customer_id, count(*) AS review_count, CAST(sum(flag) AS BIGINT) AS positive_count
  FROM (SELECT cid, id_review, max(CASE WHEN contains(review_str, 'good') THEN 1 ELSE 0 END) AS flag
        FROM movie_review WHERE cid IS NOT NULL GROUP BY cid, id_review)
  GROUP BY cid
)
SELECT CAST(coalesce(spend.customer_id, rev.customer_id) AS BIGINT) AS customer_id,
       CAST(coalesce(amount_spent, 0) AS DECIMAL(38,4)) AS amount_spent,
       CAST(coalesce(review_count, 0) AS BIGINT) AS review_count,
       CAST(coalesce(positive_count, 0) AS BIGINT) AS positive_count,
       spend.customer_id IS NOT NULL AS has_purchases, rev.customer_id IS NOT NULL AS has_reviews
FROM spend FULL OUTER JOIN rev ON spend.customer_id = rev.customer_id
