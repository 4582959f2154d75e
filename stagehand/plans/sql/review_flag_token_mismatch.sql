-- Rows where the raw substring flag and the whole-token flag for 'good' differ.
SELECT id_review, substring_flag, token_flag, review_str
FROM (
  SELECT id_review, review_str,
         CASE WHEN contains(review_str, 'good') THEN 1 ELSE 0 END AS substring_flag,
         CASE WHEN list_contains(CASE WHEN review_str IS NULL THEN NULL WHEN regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', '') = '' AND review_str <> '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END, 'good') THEN 1 ELSE 0 END AS token_flag
  FROM movie_review WHERE review_str IS NOT NULL
) WHERE substring_flag <> token_flag
