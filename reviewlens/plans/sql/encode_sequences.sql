-- Index tokens as vocabulary ids in order, unknown tokens dropped.
WITH t AS (SELECT review_id, list_filter(regexp_split_to_array(lower(coalesce(title, '') || ' ' || coalesce(review_text, '')), '[\s!-&(-/:-@\[-`{-~]+'), lambda x: x <> '') AS tokens FROM product_reviews),
u AS (SELECT review_id, unnest(tokens) AS word, unnest(generate_series(1, len(tokens))) AS pos FROM t),
c AS (SELECT word, count(*) AS count FROM u GROUP BY word),
v AS (SELECT word, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS id FROM c),
e AS (
    SELECT u.review_id, list(v.id ORDER BY u.pos) AS ids
    FROM u JOIN v ON u.word = v.word WHERE v.id < 30000 GROUP BY u.review_id
)
SELECT t.review_id, coalesce(e.ids, CAST([] AS INTEGER[])) AS ids
FROM t LEFT JOIN e ON t.review_id = e.review_id
