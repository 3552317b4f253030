-- Majority label (half to even) and mean score per review.
WITH votes AS (
    SELECT review_id, count(*) AS chunks,
           CAST(round_even(avg(CASE WHEN label = 'POSITIVE' THEN 1.0 ELSE 0.0 END), 0) AS INTEGER) AS prediction,
           avg(score) AS score
    FROM (SELECT DISTINCT * FROM chunk_scores) d
    WHERE label IS NOT NULL
    GROUP BY review_id
)
SELECT review_id, chunks, prediction, score FROM votes
