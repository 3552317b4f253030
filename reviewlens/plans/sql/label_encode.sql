-- Categories numbered 0..k-1 in code-point order.
SELECT review_id, category, CAST(dense_rank() OVER (ORDER BY category) - 1 AS INTEGER) AS code
FROM product_reviews
