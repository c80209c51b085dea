-- uses: typed_captures
WITH daily AS (
    SELECT * FROM typed_captures
    WHERE repository_id IS NOT NULL
    QUALIFY capture_id = max(capture_id) OVER (PARTITION BY repository_id, collection_date)
), starts AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY repository_id) AS dates
    FROM daily
    WINDOW in_order AS (PARTITION BY repository_id ORDER BY collection_date)
    QUALIFY place = 1 OR full_name IS DISTINCT FROM lag(full_name) OVER in_order
                      OR language IS DISTINCT FROM lag(language) OVER in_order
)
SELECT repository_id, (row_number() OVER in_order)::INTEGER AS version_no, full_name, language,
       collection_date AS valid_from, lead(collection_date) OVER in_order AS valid_to,
       coalesce(lead(place) OVER in_order, dates + 1) - place AS collections
FROM starts
WINDOW in_order AS (PARTITION BY repository_id ORDER BY collection_date)
