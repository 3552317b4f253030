-- Accuracy and confidence of summed word weights by band, with the slope a and shift b of least mean loss (Newton's method).
WITH RECURSIVE words AS (
    SELECT review_id, unnest(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(review_text, '')), '[a-z]+|[?!]')) AS word
    FROM product_reviews
), sums AS (
    SELECT review_id, sum(weight) AS m FROM words JOIN word_weights USING (word) GROUP BY review_id
), scored AS (
    SELECT CASE WHEN starts_with(sentiment, 'p') THEN 1 ELSE 0 END AS y, coalesce(m, 0) AS m
    FROM product_reviews LEFT JOIN sums USING (review_id)
), fit AS (
    SELECT 0 AS pass, 0.0::DOUBLE AS a, 0.0::DOUBLE AS b
    UNION ALL
    SELECT pass + 1, a - (hbb * ga - hab * gb) / (haa * hbb - hab * hab), b - (haa * gb - hab * ga) / (haa * hbb - hab * hab)
    FROM (
        SELECT pass, a, b, sum((p - y) * m) AS ga, sum(p - y) AS gb,
               sum(p * (1 - p) * m * m) AS haa, sum(p * (1 - p) * m) AS hab, sum(p * (1 - p)) AS hbb
        FROM (SELECT pass, a, b, y, m, 1 / (1 + exp(-(a * m + b))) AS p FROM fit, scored WHERE pass < 20)
        GROUP BY pass, a, b
    )
), judged AS (
    SELECT y, m, a * m + b AS z, 1 / (1 + exp(-abs(m))) AS confidence FROM scored, fit WHERE pass = 20
)
SELECT CAST(least(floor(confidence * 10) * 10, 90) AS INTEGER) AS band, count(*) AS reviews,
       avg(CASE WHEN (m > 0) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy, avg(confidence) AS confidence,
       avg(1 / (1 + exp(CASE WHEN m > 0 THEN -z ELSE z END))) AS corrected,
       avg(greatest(m, 0) - m * y + ln(1 + exp(-abs(m)))) AS loss_before,
       avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss_after
FROM judged GROUP BY band
