-- One-row profile of review text.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE review_str IS NULL) AS n_null,
       count(*) FILTER (WHERE review_str = '') AS n_empty,
       count(*) FILTER (WHERE review_str <> '' AND regexp_full_match(review_str, '[ \t\n\x0B\f\r]+')) AS n_blank,
       count(*) FILTER (WHERE regexp_matches(review_str, '[\n\r]')) AS n_multiline,
       count(*) FILTER (WHERE contains(review_str, '"')) AS n_quote,
       count(*) FILTER (WHERE regexp_matches(review_str, '[^\x00-\x7F]')) AS n_non_ascii,
       count(*) FILTER (WHERE length(review_str) > 1000) AS n_over_1000,
       count(*) FILTER (WHERE cid IS NULL) AS n_null_cid
FROM movie_review
