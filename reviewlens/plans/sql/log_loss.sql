-- Mean cross-entropy of chunk probabilities of positive, clipped.
WITH c AS (
    SELECT d.label AS chunk_label, d.score, CASE WHEN starts_with(p.sentiment, 'p') THEN 1 ELSE 0 END AS y
    FROM (SELECT DISTINCT * FROM chunk_scores) d JOIN product_reviews p ON d.review_id = p.review_id
    WHERE d.label IS NOT NULL AND d.score IS NOT NULL
), q AS (
    SELECT y, least(greatest(CASE WHEN chunk_label = 'POSITIVE' THEN score ELSE 1 - score END, 1e-7), 1 - 1e-7) AS p
    FROM c
)
SELECT count(*) AS n, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS loss FROM q
