-- Keyword flag against each labelled review's latest label.
WITH latest AS (
  SELECT id_review, arg_max(label, (labeled_at, label)) AS label FROM review_labels GROUP BY id_review
), pos AS (
  SELECT DISTINCT id_review FROM movie_review WHERE contains(review_str, 'good')
)
SELECT CAST(CASE WHEN pos.id_review IS NULL THEN 0 ELSE 1 END AS INTEGER) AS flag,
       CAST(latest.label AS INTEGER) AS label, count(*) AS n_reviews
FROM latest LEFT JOIN pos USING (id_review)
GROUP BY ALL
