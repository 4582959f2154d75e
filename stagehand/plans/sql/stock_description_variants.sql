-- Products sold under two or more trimmed, upper-cased descriptions.
SELECT stock_code, count(*) AS n_variants, list_sort(list(v)) AS variants
FROM (SELECT DISTINCT stock_code, upper(trim(description)) AS v FROM user_purchase WHERE NOT (description IS NULL OR description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))
GROUP BY stock_code HAVING count(*) >= 2
