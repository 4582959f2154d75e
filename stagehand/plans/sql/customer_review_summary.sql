-- Per customer: distinct reviews and distinct reviews with a 'good' row.
SELECT cid, count(*) AS n_reviews, CAST(sum(flag) AS BIGINT) AS n_positive,
       CAST(sum(flag) AS DOUBLE) / count(*) AS positive_share
FROM (SELECT cid, id_review, max(CASE WHEN contains(review_str, 'good') THEN 1 ELSE 0 END) AS flag
      FROM movie_review WHERE cid IS NOT NULL GROUP BY cid, id_review)
GROUP BY cid
