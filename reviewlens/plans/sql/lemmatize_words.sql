-- Word tokens replaced by their lemma where the lexicon lists them.
WITH t AS (
    SELECT review_id, regexp_extract_all(trim(regexp_replace(regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(review_text, '')), '[^a-z?! ]', ' ', 'g'), ' +', ' ', 'g')), '[a-z]+|[?!]') AS tokens
    FROM product_reviews
), u AS (
    SELECT review_id, unnest(tokens) AS tok, unnest(generate_series(1, len(tokens))) AS pos FROM t
), l AS (
    SELECT u.review_id, string_agg(coalesce(x.lemma, u.tok), ' ' ORDER BY u.pos) AS text
    FROM u LEFT JOIN lemma_lexicon x ON u.tok = x.word
    GROUP BY u.review_id
)
SELECT t.review_id, coalesce(l.text, '') AS text FROM t LEFT JOIN l ON t.review_id = l.review_id
