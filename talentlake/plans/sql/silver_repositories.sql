-- uses: typed_captures
SELECT * EXCLUDE (collection_date, capture_id, is_newest), 'github' AS source
FROM typed_captures
WHERE is_newest AND repository_name IS NOT NULL AND language IS NOT NULL
