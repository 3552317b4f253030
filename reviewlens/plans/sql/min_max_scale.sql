-- The rating scaled to [0, 1] over the whole table; constant gives 0.
WITH b AS (SELECT min(rating) AS lo, max(rating) AS hi FROM product_reviews)
SELECT review_id, rating,
       CASE WHEN rating IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (rating - lo) / (hi - lo) END AS scaled
FROM product_reviews, b
