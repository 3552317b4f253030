-- Lower-case runs of two or more Unicode letters, digits or underscores.
SELECT review_id, regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(review_text, '')), '[\p{L}\p{N}_]{2,}') AS terms
FROM product_reviews
