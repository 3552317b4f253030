-- Mean cross-entropy of summed word weights, taken as logits, per category and in total.
WITH words AS (
    SELECT review_id, unnest(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(review_text, '')), '[a-z]+|[?!]')) AS word
    FROM product_reviews
), sums AS (
    SELECT review_id, sum(weight) AS z FROM words JOIN word_weights USING (word) GROUP BY review_id
), scored AS (
    SELECT category, CASE WHEN starts_with(sentiment, 'p') THEN 1 ELSE 0 END AS y, coalesce(z, 0) AS z
    FROM product_reviews LEFT JOIN sums USING (review_id)
)
SELECT category, count(*) AS n, avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss
FROM scored GROUP BY ROLLUP (category)
