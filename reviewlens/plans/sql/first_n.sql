-- The 100 reviews with the smallest id.
SELECT review_id, sentiment, rating, helpful, title, review_text
FROM product_reviews ORDER BY review_id LIMIT 100
