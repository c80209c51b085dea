-- The non-null items of every repository page that was answered.
WITH entries AS (
    SELECT page_id, search_language, collection_date,
           unnest(body.items) AS item, generate_subscripts(body.items, 1) AS list_position
    FROM repo_pages
    WHERE http_status = 200
)
SELECT item.*, search_language, collection_date, page_id, list_position FROM entries WHERE item IS NOT NULL
