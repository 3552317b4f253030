-- Maximum, mean and median length of word-cleaned title plus body.
WITH t AS (SELECT length(trim(regexp_replace(regexp_replace(lower(coalesce(title, '')), '[^a-z?! ]', ' ', 'g'), ' +', ' ', 'g')) || ' ' || trim(regexp_replace(regexp_replace(lower(coalesce(review_text, '')), '[^a-z?! ]', ' ', 'g'), ' +', ' ', 'g'))) AS len FROM product_reviews)
SELECT count(*) AS n, CAST(max(len) AS BIGINT) AS max_len, avg(len) AS mean_len,
       CAST(median(len) AS DOUBLE) AS median_len
FROM t
