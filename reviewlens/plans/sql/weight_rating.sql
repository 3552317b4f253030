-- Ratings moved by net helpful votes, agreeing votes counted exactly.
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
)
SELECT review_id, rating, helpful, weighted FROM w
