-- Word tokens of word-cleaned title and body.
SELECT review_id, regexp_extract_all(trim(regexp_replace(regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(review_text, '')), '[^a-z?! ]', ' ', 'g'), ' +', ' ', 'g')), '[a-z]+|[?!]') AS tokens
FROM product_reviews
