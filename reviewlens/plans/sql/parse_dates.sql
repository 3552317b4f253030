-- Free-text dates as epoch seconds at UTC midnight.
SELECT review_id, date, CAST(epoch(try_strptime(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ['%B %d, %Y', '%b %d, %Y', '%d %b, %Y', '%d %B, %Y', '%B %d %Y', '%b %d %Y', '%Y-%m-%d'])) AS BIGINT) AS date_seconds
FROM product_reviews
