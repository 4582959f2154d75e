-- Lower-case whitespace tokens per review (trailing whitespace dropped first).
SELECT id_review, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens
FROM (SELECT id_review, CASE WHEN review_str IS NULL THEN NULL WHEN regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', '') = '' AND review_str <> '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM movie_review)
