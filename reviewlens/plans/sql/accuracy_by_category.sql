-- Accuracy per category plus a total row with a null category.
WITH votes AS (
    SELECT review_id, count(*) AS chunks,
           CAST(round_even(avg(CASE WHEN label = 'POSITIVE' THEN 1.0 ELSE 0.0 END), 0) AS INTEGER) AS prediction,
           avg(score) AS score
    FROM (SELECT DISTINCT * FROM chunk_scores) d
    WHERE label IS NOT NULL
    GROUP BY review_id
),
aligned AS (
    SELECT v.review_id, p.category, CASE WHEN starts_with(p.sentiment, 'p') THEN 1 ELSE 0 END AS label,
           v.prediction, v.score
    FROM votes v JOIN product_reviews p ON v.review_id = p.review_id
)
SELECT category, count(*) AS n,
       CAST(sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) / CAST(count(*) AS DOUBLE) AS accuracy
FROM aligned GROUP BY ROLLUP (category)
