-- Every value of every fetched advert that is neither null nor an object, under its dotted path.
-- uses: advert_records
WITH RECURSIVE walked AS (
    SELECT page_id, list_position, NULL::VARCHAR AS field_path, advert AS content FROM advert_records
    UNION ALL
    SELECT page_id, list_position, concat_ws('.', field_path, name), content -> ('/' || name)
    FROM (SELECT *, unnest(json_keys(content)) AS name FROM walked WHERE json_type(content) = 'OBJECT')
)
SELECT page_id, list_position, field_path, content ->> '$' AS text
FROM walked
WHERE json_type(content) NOT IN ('OBJECT', 'NULL')
