-- Pixels scaled by 1/255 and flattened row by row.
SELECT image_id, label, list_transform(flatten(pixels), lambda v: v / 255.0) AS values FROM digit_images
