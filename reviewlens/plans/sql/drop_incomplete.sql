-- Reviews with both a rating and a date.
SELECT review_id, category, sentiment, rating, date, title
FROM product_reviews WHERE rating IS NOT NULL AND date IS NOT NULL
