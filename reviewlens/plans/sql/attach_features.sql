-- Reviews with one valid title vector and one valid body vector.
WITH v AS (
    SELECT DISTINCT review_id, field, embedding FROM review_vectors
    WHERE embedding IS NOT NULL AND len(embedding) = 384
), k AS (
    SELECT review_id, field, count(*) AS n, first(embedding) AS e FROM v GROUP BY review_id, field
), w AS (
    SELECT review_id, max(CASE WHEN field = 'title' THEN e END) AS title_vec,
           max(CASE WHEN field = 'review_text' THEN e END) AS review_vec
    FROM k WHERE n = 1 GROUP BY review_id
)
SELECT p.review_id, CASE WHEN starts_with(p.sentiment, 'p') THEN 1 ELSE 0 END AS label, p.rating,
       w.title_vec, w.review_vec
FROM product_reviews p JOIN w ON p.review_id = w.review_id
WHERE w.title_vec IS NOT NULL AND w.review_vec IS NOT NULL
