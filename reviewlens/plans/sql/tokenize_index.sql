-- Lower-case words split on white space and ASCII punctuation but the apostrophe.
SELECT review_id, list_filter(regexp_split_to_array(lower(coalesce(title, '') || ' ' || coalesce(review_text, '')), '[\s!-&(-/:-@\[-`{-~]+'), lambda x: x <> '') AS tokens
FROM product_reviews
