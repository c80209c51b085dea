-- The objects in the results list of every advert page that was answered with valid JSON.
WITH listed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM advert_pages
    WHERE http_status = 200
), entries AS (
    SELECT page_id, search_country, search_query, collection_date,
           unnest(results) AS advert, generate_subscripts(results, 1) AS list_position
    FROM listed
)
SELECT * FROM entries WHERE json_type(advert) = 'OBJECT'
