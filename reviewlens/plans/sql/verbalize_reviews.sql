-- Rating, votes and title as a cleaned header; cleaned body.
SELECT review_id,
       trim(regexp_replace(regexp_replace(regexp_replace(lower('user rating ' || coalesce(CAST(CAST(trunc(rating) AS BIGINT) AS VARCHAR), '') || '. ' || CASE WHEN length(coalesce(helpful, '')) > 0 THEN 'deemed helpful by ' || helpful ELSE '' END || '. ' || coalesce(title, '')), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS header,
       trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(review_text, '')), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS body
FROM product_reviews
