-- Pairs of products on at least one in a hundred invoices.
WITH held AS (SELECT DISTINCT invoice_no, stock_code FROM user_purchase WHERE NOT starts_with(invoice_no, 'C')),
     total AS (SELECT count(DISTINCT invoice_no) AS n FROM held),
     items AS (SELECT stock_code, count(*) AS n FROM held GROUP BY stock_code),
     pairs AS (
       SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS n_baskets
       FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
       GROUP BY ALL
     )
SELECT code_a, code_b, n_baskets,
       n_baskets / a.n AS share_a, n_baskets / b.n AS share_b,
       CAST(n_baskets AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN items a ON a.stock_code = code_a JOIN items b ON b.stock_code = code_b, total
WHERE 100 * n_baskets >= total.n
