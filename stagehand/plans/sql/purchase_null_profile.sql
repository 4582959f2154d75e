-- Missing values per purchase column (NULL, or a token in a text field).
SELECT 'invoice_no' AS column_name, count(*) FILTER (WHERE (invoice_no IS NULL OR invoice_no IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS n_missing, count(*) AS n_rows FROM user_purchase
UNION ALL
SELECT 'stock_code' AS column_name, count(*) FILTER (WHERE (stock_code IS NULL OR stock_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS n_missing, count(*) AS n_rows FROM user_purchase
UNION ALL
SELECT 'description' AS column_name, count(*) FILTER (WHERE (description IS NULL OR description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS n_missing, count(*) AS n_rows FROM user_purchase
UNION ALL
SELECT 'quantity' AS column_name, count(*) FILTER (WHERE (quantity IS NULL OR quantity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS n_missing, count(*) AS n_rows FROM user_purchase
UNION ALL
SELECT 'invoice_date' AS column_name, count(*) FILTER (WHERE (invoice_date IS NULL OR invoice_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS n_missing, count(*) AS n_rows FROM user_purchase
UNION ALL
SELECT 'unit_price' AS column_name, count(*) FILTER (WHERE (unit_price IS NULL OR unit_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS n_missing, count(*) AS n_rows FROM user_purchase
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS n_missing, count(*) AS n_rows FROM user_purchase
UNION ALL
SELECT 'country' AS column_name, count(*) FILTER (WHERE (country IS NULL OR country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS n_missing, count(*) AS n_rows FROM user_purchase
UNION ALL
SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS n_missing, count(*) AS n_rows FROM user_purchase
UNION ALL
SELECT 'landed_at' AS column_name, count(*) FILTER (WHERE landed_at IS NULL) AS n_missing, count(*) AS n_rows FROM user_purchase
