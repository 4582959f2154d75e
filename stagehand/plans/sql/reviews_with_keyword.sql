-- Reviews whose raw text contains 'good', case-sensitively.
SELECT cid, review_str, id_review FROM movie_review WHERE contains(review_str, 'good')
