-- Scaled, flattened pixels cut back into consecutive rows of 28 values.
WITH f AS (
    SELECT image_id, list_transform(flatten(pixels), lambda v: v / 255.0) AS vals FROM digit_images
)
SELECT image_id,
       list_transform(generate_series(0, CAST(ceil(len(vals) / 28.0) AS BIGINT) - 1),
                      lambda r: vals[r * 28 + 1 : least(r * 28 + 28, len(vals))]) AS pixels
FROM f
