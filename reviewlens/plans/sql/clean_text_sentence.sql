-- Title and body cleaned for sentence models; null stays null.
SELECT review_id, trim(regexp_replace(regexp_replace(regexp_replace(lower(title), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS title, trim(regexp_replace(regexp_replace(regexp_replace(lower(review_text), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS review_text
FROM product_reviews
