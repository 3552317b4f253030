-- Every 12,500-character chunk inside the sentiment prompt, as a system message.
WITH RECURSIVE v AS (SELECT review_id, trim(regexp_replace(regexp_replace(regexp_replace(lower('user rating ' || coalesce(CAST(CAST(trunc(rating) AS BIGINT) AS VARCHAR), '') || '. ' || CASE WHEN length(coalesce(helpful, '')) > 0 THEN 'deemed helpful by ' || helpful ELSE '' END || '. ' || coalesce(title, '')), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS header, trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(review_text, '')), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS body FROM product_reviews),
-- One wrap step per recursion: the piece is everything before the last space
-- within the first 12,501 characters of ' ' + rest + ' ' (the greedy choice);
-- a word longer than the room left (none exceeds 12,500 here) would be cut.
w(review_id, header, idx, piece, rest) AS (
    SELECT review_id, header, -1, CAST(NULL AS VARCHAR), ' ' || body || ' ' FROM v
    UNION ALL
    SELECT review_id, header, idx + 1,
           trim(CASE WHEN p >= 2 THEN left(rest, p - 1) ELSE left(rest, 12500) END),
           CASE WHEN p >= 2 THEN substr(rest, p + 1) ELSE substr(rest, 12501) END
    FROM (SELECT *, CASE WHEN strpos(reverse(left(rest, 12501)), ' ') = 0 THEN 0
                         ELSE length(left(rest, 12501)) - strpos(reverse(left(rest, 12501)), ' ') + 1 END AS p
          FROM w WHERE length(trim(rest)) > 0) s
), c AS (
    SELECT review_id, CAST(idx AS INTEGER) AS chunk_idx, header || ' ' || piece AS chunk FROM w WHERE idx >= 0
    UNION ALL
    SELECT review_id, 0, header FROM v WHERE body = ''
)
SELECT review_id, chunk_idx, 'system' AS role,
       'You are a sentiment classifier. Focus on the rating number, how many people found the review useful, and then the review text itself. Review: ' || chunk || '. What is the sentiment? positive or negative? and how sure you are between 0-1' AS content
FROM c
