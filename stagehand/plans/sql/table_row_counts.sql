-- Rows of each raw table.
SELECT 'user_purchase' AS table_name, count(*) AS n_rows, count(*) = 0 AS is_empty FROM user_purchase
UNION ALL SELECT 'movie_review', count(*), count(*) = 0 FROM movie_review
UNION ALL SELECT 'review_labels', count(*), count(*) = 0 FROM review_labels
UNION ALL SELECT 'loan_application', count(*), count(*) = 0 FROM loan_application
UNION ALL SELECT 'chart_entries', count(*), count(*) = 0 FROM chart_entries
