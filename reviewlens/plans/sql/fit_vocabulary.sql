-- Index tokens ranked by count, ties by word; ids 1..29,999.
WITH t AS (SELECT unnest(list_filter(regexp_split_to_array(lower(coalesce(title, '') || ' ' || coalesce(review_text, '')), '[\s!-&(-/:-@\[-`{-~]+'), lambda x: x <> '')) AS word FROM product_reviews),
c AS (SELECT word, count(*) AS count FROM t GROUP BY word),
r AS (SELECT word, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS id, count FROM c)
SELECT word, id, count FROM r WHERE id < 30000
