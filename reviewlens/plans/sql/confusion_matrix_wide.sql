-- Two rows, one per true label, counting predictions 0 and 1.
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
), grid AS (SELECT * FROM (VALUES (0), (1)) g(label))
SELECT g.label,
       count(CASE WHEN a.prediction = 0 THEN 1 END) AS pred_0,
       count(CASE WHEN a.prediction = 1 THEN 1 END) AS pred_1
FROM grid g LEFT JOIN aligned a ON g.label = a.label
GROUP BY g.label
