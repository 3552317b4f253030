-- One row per distinct message: text cleaned for the word model (null as '')
-- and its number of space-separated tokens.
WITH m AS (
    SELECT DISTINCT message_id, session_id, sent_at,
           trim(regexp_replace(regexp_replace(lower(coalesce(text, '')), '[^a-z?! ]', ' ', 'g'), ' +', ' ', 'g')) AS text
    FROM chat_messages
)
SELECT message_id, session_id, sent_at, text,
       CAST(CASE WHEN text = '' THEN 0 ELSE len(string_split(text, ' ')) END AS INTEGER) AS tokens
FROM m
