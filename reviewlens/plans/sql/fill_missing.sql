-- Null helpful, title and body become ''.
SELECT review_id, coalesce(helpful, '') AS helpful, coalesce(title, '') AS title,
       coalesce(review_text, '') AS review_text, rating, sentiment
FROM product_reviews
