-- uses: advert_fields
WITH filled AS (
    SELECT collection_date, field_path, count(*) AS filled_count
    FROM advert_fields JOIN advert_pages USING (page_id)
    GROUP BY ALL
), paths AS (
    SELECT field_path, min(collection_date) AS first_seen FROM filled GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(field_path) FROM paths)) AS field_path
    FROM (SELECT collection_date, count(*) AS record_count FROM advert_records GROUP BY ALL)
)
SELECT collection_date, field_path, record_count, coalesce(filled_count, 0) AS filled_count, first_seen
FROM grid JOIN paths USING (field_path) LEFT JOIN filled USING (collection_date, field_path)
