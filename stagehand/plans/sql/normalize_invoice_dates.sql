-- Raw US invoice dates parsed and rewritten as minute ISO text.
SELECT invoice_no, invoice_date, ts AS invoice_ts, strftime(ts, '%Y-%m-%d %H:%M') AS invoice_iso
FROM (SELECT invoice_no, invoice_date, CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS ts FROM user_purchase)
