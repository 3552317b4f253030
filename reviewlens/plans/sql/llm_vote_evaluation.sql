-- Votes of the latest answer per chunk, confusion cells and accuracy.
WITH d AS (SELECT DISTINCT * FROM llm_replies),
r AS (
    SELECT *, row_number() OVER (PARTITION BY review_id, chunk_idx
                                 ORDER BY attempt DESC, request_id DESC) AS rn
    FROM d WHERE reply IS NOT NULL
), chunks AS (SELECT DISTINCT review_id, chunk_idx FROM d),
lab AS (
    SELECT c.review_id,
           CASE WHEN r.reply IS NOT NULL AND contains(r.reply, 'positive') THEN 1.0 ELSE 0.0 END AS v
    FROM chunks c LEFT JOIN r ON c.review_id = r.review_id AND c.chunk_idx = r.chunk_idx AND r.rn = 1
), votes AS (
    SELECT review_id, CAST(round_even(avg(v), 0) AS INTEGER) AS prediction FROM lab GROUP BY review_id
), al AS (
    SELECT CASE WHEN starts_with(p.sentiment, 'p') THEN 1 ELSE 0 END AS label, v.prediction
    FROM votes v JOIN product_reviews p ON v.review_id = p.review_id
), grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction))
SELECT g.label, g.prediction, count(al.label) AS n,
       (SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM al) AS accuracy
FROM grid g LEFT JOIN al ON g.label = al.label AND g.prediction = al.prediction
GROUP BY g.label, g.prediction
