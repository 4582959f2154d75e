-- Reviews as text: the integers become their decimal digits.
SELECT CAST(cid AS VARCHAR) AS cid, review_str, CAST(id_review AS VARCHAR) AS id_review FROM movie_review
