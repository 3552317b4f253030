-- Weighted rating scaled over rows with a rating; text passes through.
WITH h AS (
    SELECT review_id, rating, helpful, trim(coalesce(helpful, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM product_reviews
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
    SELECT p.review_id, w.weighted, p.title, p.review_text,
           CASE WHEN starts_with(p.sentiment, 'p') THEN 1 ELSE 0 END AS label
    FROM product_reviews p JOIN w ON p.review_id = w.review_id WHERE p.rating IS NOT NULL
), bounds AS (SELECT min(weighted) AS r0, max(weighted) AS r1 FROM k)
SELECT review_id, CASE WHEN r1 = r0 THEN 0.0 ELSE (weighted - r0) / (r1 - r0) END AS rating,
       title, review_text, label
FROM k, bounds
