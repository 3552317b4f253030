-- Each distinct message, sentence-cleaned (null as ''), cut into 450-character
-- greedy word-wrap pieces; an empty message gives one empty chunk.
-- Equal to the greedy wrap while no word is 450 characters or longer.
WITH m AS (
    SELECT DISTINCT message_id,
           trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(text, '')), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS body
    FROM chat_messages
), p AS (
    SELECT message_id, list_transform(regexp_extract_all(' ' || body || ' ', '(.{1,450}) ', 1), lambda x: trim(x)) AS pieces
    FROM m
), q AS (
    SELECT message_id, CASE WHEN len(pieces) = 0 THEN [''] ELSE pieces END AS pieces FROM p
)
SELECT message_id, CAST(unnest(generate_series(0, len(pieces) - 1)) AS INTEGER) AS chunk_idx, unnest(pieces) AS chunk
FROM q
