-- The modelling columns, body renamed review, label last.
SELECT review_id, category, date, rating, helpful, title, review_text AS review, sentiment
FROM product_reviews
