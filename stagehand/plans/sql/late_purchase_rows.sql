-- Rows landed more than two days after their invoice time.
SELECT invoice_no, stock_code, source_file, ts AS invoice_ts, landed_at,
       CAST(floor(epoch(landed_at - ts) / 86400) AS INTEGER) AS delay_days
FROM (SELECT *, CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS ts FROM user_purchase)
WHERE ts IS NOT NULL AND landed_at > ts + INTERVAL 2 DAY
