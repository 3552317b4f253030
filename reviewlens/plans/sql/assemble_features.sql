-- Prepared category, date and rating, then the 384 title and 384 body values,
-- for reviews that have both the prepared row and both stored vectors.
WITH pf AS (
WITH h AS (
    SELECT review_id, rating, helpful, trim(helpful, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM product_reviews
), hv AS (
    SELECT *, CASE WHEN regexp_matches(t, '^([+-]?\d+) *of *([+-]?\d+)$')
                   THEN TRY_CAST(regexp_extract(t, '^([+-]?\d+) *of *([+-]?\d+)$', 1) AS BIGINT) END AS a0,
              CASE WHEN regexp_matches(t, '^([+-]?\d+) *of *([+-]?\d+)$')
                   THEN TRY_CAST(regexp_extract(t, '^([+-]?\d+) *of *([+-]?\d+)$', 2) AS BIGINT) END AS b0
    FROM h
), hp AS (
    SELECT *, CASE WHEN a0 IS NOT NULL AND b0 > 0 THEN a0 END AS a,
              CASE WHEN a0 IS NOT NULL AND b0 > 0 THEN b0 END AS b
    FROM hv
), w AS (
    SELECT review_id, rating, helpful,
           CASE WHEN b IS NOT NULL THEN rating + trunc(rating) * CAST(2 * a - b AS DOUBLE)
                ELSE rating END AS weighted
    FROM hp
),
k AS (
    SELECT p.review_id, p.category, CASE WHEN starts_with(p.sentiment, 'p') THEN 1 ELSE 0 END AS label,
           CAST(epoch(try_strptime(trim(p.date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ['%B %d, %Y', '%b %d, %Y', '%d %b, %Y', '%d %B, %Y', '%B %d %Y', '%b %d %Y', '%Y-%m-%d'])) AS BIGINT) AS ds, w.weighted
    FROM product_reviews p JOIN w ON p.review_id = w.review_id
    WHERE p.rating IS NOT NULL AND CAST(epoch(try_strptime(trim(p.date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ['%B %d, %Y', '%b %d, %Y', '%d %b, %Y', '%d %B, %Y', '%B %d %Y', '%b %d %Y', '%Y-%m-%d'])) AS BIGINT) IS NOT NULL
), c AS (
    SELECT *, dense_rank() OVER (ORDER BY category) - 1 AS code FROM k
), bounds AS (
    SELECT min(code) AS c0, max(code) AS c1, min(ds) AS d0, max(ds) AS d1,
           min(weighted) AS r0, max(weighted) AS r1
    FROM c
)
SELECT review_id,
       CASE WHEN c1 = c0 THEN 0.0 ELSE (code - c0) / CAST(c1 - c0 AS DOUBLE) END AS category,
       CASE WHEN d1 = d0 THEN 0.0 ELSE (ds - d0) / CAST(d1 - d0 AS DOUBLE) END AS date,
       CASE WHEN r1 = r0 THEN 0.0 ELSE (weighted - r0) / (r1 - r0) END AS rating,
       label
FROM c, bounds
), af AS (
WITH v AS (
    SELECT DISTINCT review_id, field, embedding FROM review_vectors
    WHERE embedding IS NOT NULL AND len(embedding) = 384
), k AS (
    SELECT review_id, field, count(*) AS n, first(embedding) AS e FROM v GROUP BY review_id, field
), w AS (
    SELECT review_id, max(CASE WHEN field = 'title' THEN e END) AS title_vec,
           max(CASE WHEN field = 'review_text' THEN e END) AS review_vec
    FROM k WHERE n = 1 GROUP BY review_id
)
SELECT p.review_id, CASE WHEN starts_with(p.sentiment, 'p') THEN 1 ELSE 0 END AS label, p.rating,
       w.title_vec, w.review_vec
FROM product_reviews p JOIN w ON p.review_id = w.review_id
WHERE w.title_vec IS NOT NULL AND w.review_vec IS NOT NULL
)
SELECT pf.review_id,
       list_concat([pf.category, pf.date, pf.rating],
                   list_transform(af.title_vec, lambda v: CAST(v AS DOUBLE)),
                   list_transform(af.review_vec, lambda v: CAST(v AS DOUBLE))) AS features,
       CAST(pf.label AS INTEGER) AS label
FROM pf JOIN af ON pf.review_id = af.review_id
