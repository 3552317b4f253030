-- The 20 shortest and 20 longest reviews by cleaned length.
WITH t AS (SELECT review_id, CAST(length(trim(regexp_replace(regexp_replace(lower(coalesce(title, '')), '[^a-z?! ]', ' ', 'g'), ' +', ' ', 'g')) || ' ' || trim(regexp_replace(regexp_replace(lower(coalesce(review_text, '')), '[^a-z?! ]', ' ', 'g'), ' +', ' ', 'g'))) AS BIGINT) AS length FROM product_reviews),
r AS (
    SELECT *, row_number() OVER (ORDER BY length, review_id) AS s,
              row_number() OVER (ORDER BY length DESC, review_id DESC) AS l
    FROM t
)
SELECT 'shortest' AS extreme, CAST(s AS INTEGER) AS rank, review_id, length FROM r WHERE s <= 20
UNION ALL
SELECT 'longest' AS extreme, CAST(l AS INTEGER) AS rank, review_id, length FROM r WHERE l <= 20
