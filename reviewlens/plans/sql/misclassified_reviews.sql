-- Reviews whose voted prediction differs from the label, with header and body.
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
SELECT a.review_id, a.label, a.prediction, a.score,
       trim(regexp_replace(regexp_replace(regexp_replace(lower('user rating ' || coalesce(CAST(CAST(trunc(p.rating) AS BIGINT) AS VARCHAR), '') || '. ' || CASE WHEN length(coalesce(p.helpful, '')) > 0 THEN 'deemed helpful by ' || p.helpful ELSE '' END || '. ' || coalesce(p.title, '')), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS header,
       trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(p.review_text, '')), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS body
FROM aligned a JOIN product_reviews p ON a.review_id = p.review_id
WHERE a.label <> a.prediction
