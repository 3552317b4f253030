-- Sentence-cleaned 'title. body' lemmatized piece by piece between dots.
WITH t AS (
    SELECT review_id, trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '') || '. ' || coalesce(review_text, '')), '[^a-z0-9.?! ]', ' ', 'g'), '\.+', '.', 'g'), ' +', ' ', 'g')) AS text
    FROM product_reviews
), p AS (
    SELECT review_id, unnest(string_split(text, '.')) AS piece,
           unnest(generate_series(1, len(string_split(text, '.')))) AS pi
    FROM t
), k AS (
    SELECT review_id, pi, regexp_extract_all(piece, '[a-z0-9]+|[?!]') AS toks FROM p
), u AS (
    SELECT review_id, pi, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos FROM k
), l AS (
    SELECT u.review_id, u.pi, string_agg(coalesce(x.lemma, u.tok), ' ' ORDER BY u.pos) AS s
    FROM u LEFT JOIN lemma_lexicon x ON u.tok = x.word
    GROUP BY u.review_id, u.pi
), j AS (
    SELECT k.review_id, string_agg(coalesce(l.s, ''), '.' ORDER BY k.pi) AS text
    FROM k LEFT JOIN l ON k.review_id = l.review_id AND k.pi = l.pi
    GROUP BY k.review_id
)
SELECT t.review_id, CASE WHEN t.text = '' THEN '' ELSE j.text END AS text
FROM t LEFT JOIN j ON t.review_id = j.review_id
