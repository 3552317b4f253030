-- Title and body cleaned for word models; null becomes ''.
SELECT review_id, trim(regexp_replace(regexp_replace(lower(coalesce(title, '')), '[^a-z?! ]', ' ', 'g'), ' +', ' ', 'g')) AS title, trim(regexp_replace(regexp_replace(lower(coalesce(review_text, '')), '[^a-z?! ]', ' ', 'g'), ' +', ' ', 'g')) AS review_text
FROM product_reviews
