-- Scaled rating, padded ids of the lemmatized text (space-split vocabulary), label.
WITH t AS (
    SELECT review_id, regexp_extract_all(trim(regexp_replace(regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(review_text, '')), '[^a-z?! ]', ' ', 'g'), ' +', ' ', 'g')), '[a-z]+|[?!]') AS tokens
    FROM product_reviews
), u AS (
    SELECT review_id, unnest(tokens) AS tok, unnest(generate_series(1, len(tokens))) AS pos FROM t
), lem AS (
    SELECT u.review_id, u.pos, coalesce(x.lemma, u.tok) AS word
    FROM u LEFT JOIN lemma_lexicon x ON u.tok = x.word
), c AS (SELECT word, count(*) AS count FROM lem GROUP BY word),
v AS (SELECT word, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS id FROM c),
e AS (
    SELECT lem.review_id, list(v.id ORDER BY lem.pos) AS ids
    FROM lem JOIN v ON lem.word = v.word WHERE v.id < 30000 GROUP BY lem.review_id
), b AS (SELECT min(rating) AS lo, max(rating) AS hi FROM product_reviews),
s AS (
    SELECT p.review_id,
           CASE WHEN p.rating IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (p.rating - lo) / (hi - lo) END AS rating,
           coalesce(e.ids, CAST([] AS INTEGER[])) AS ids,
           CASE WHEN starts_with(p.sentiment, 'p') THEN 1 ELSE 0 END AS label
    FROM product_reviews p LEFT JOIN e ON p.review_id = e.review_id, b
)
SELECT review_id, rating, CAST(CASE WHEN len(ids) >= 1000 THEN ids[len(ids) - 999:] ELSE list_concat(list_transform(range(1000 - len(ids)), lambda i: 0), ids) END AS INTEGER[]) AS ids, label FROM s
