-- Header plus each 450-character word-wrapped piece of the cleaned body.
-- Equal to the greedy wrap while no word is 450 characters or longer.
WITH v AS (SELECT review_id, trim(regexp_replace(regexp_replace(regexp_replace(lower('user rating ' || coalesce(CAST(CAST(trunc(rating) AS BIGINT) AS VARCHAR), '') || '. ' || CASE WHEN length(coalesce(helpful, '')) > 0 THEN 'deemed helpful by ' || helpful ELSE '' END || '. ' || coalesce(title, '')), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS header, trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(review_text, '')), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS body FROM product_reviews),
p AS (
    SELECT review_id, header,
           list_transform(regexp_extract_all(' ' || body || ' ', '(.{1,450}) ', 1), lambda x: trim(x)) AS pieces
    FROM v
), q AS (
    SELECT review_id, header, CASE WHEN len(pieces) = 0 THEN [''] ELSE pieces END AS pieces FROM p
), u AS (
    SELECT review_id, header, unnest(pieces) AS piece, unnest(generate_series(0, len(pieces) - 1)) AS i FROM q
)
SELECT review_id, CAST(i AS INTEGER) AS chunk_idx,
       CASE WHEN piece = '' THEN header ELSE header || ' ' || piece END AS chunk
FROM u
