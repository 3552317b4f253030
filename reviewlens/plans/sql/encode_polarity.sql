-- 0/1 label from the sentiment text and its name back.
SELECT review_id, CASE WHEN starts_with(sentiment, 'p') THEN 1 ELSE 0 END AS label,
       CASE WHEN starts_with(sentiment, 'p') THEN 'positive' ELSE 'negative' END AS name
FROM product_reviews
