-- Title and body joined with one space; a null part counts as ''.
SELECT review_id, coalesce(title, '') || ' ' || coalesce(review_text, '') AS text
FROM product_reviews
