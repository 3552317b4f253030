-- Each stored reply once with its 0/1 label.
SELECT request_id, review_id, chunk_idx, attempt, reply, error,
       CASE WHEN reply IS NULL THEN NULL WHEN contains(reply, 'positive') THEN 1 ELSE 0 END AS label
FROM (SELECT DISTINCT * FROM llm_replies)
