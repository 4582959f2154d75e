-- One row per review id whose distinct rows all agree.
WITH d AS (SELECT DISTINCT cid, review_str, id_review FROM movie_review),
     n AS (SELECT id_review, count(*) AS versions FROM d GROUP BY id_review)
SELECT d.cid, d.review_str, d.id_review FROM d JOIN n USING (id_review) WHERE versions = 1
