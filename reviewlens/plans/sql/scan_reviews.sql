-- Records of labeled files with category and sentiment from the path.
SELECT record_id, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS category,
       regexp_extract(file_path, '([^/.]*)[^/]*$', 1) AS sentiment, file_path, record
FROM review_records
WHERE regexp_matches(file_path, '/(positive|negative)\.review$') AND contains(record, '<review>')
