-- Chunks whose every call failed: attempts and the error of the latest.
WITH d AS (SELECT DISTINCT * FROM llm_replies),
r AS (
    SELECT *, row_number() OVER (PARTITION BY review_id, chunk_idx
                                 ORDER BY attempt DESC, requested_at DESC, request_id DESC) AS rn
    FROM d
), g AS (
    SELECT review_id, chunk_idx, count(*) AS attempts, count(reply) AS answered
    FROM d GROUP BY review_id, chunk_idx
)
SELECT g.review_id, g.chunk_idx, g.attempts, r.error AS last_error
FROM g JOIN r ON g.review_id = r.review_id AND g.chunk_idx = r.chunk_idx AND r.rn = 1
WHERE g.answered = 0
