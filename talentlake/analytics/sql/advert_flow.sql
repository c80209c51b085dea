-- uses: advert_collections
WITH sets AS (
    SELECT search_country, collection_date, list(DISTINCT id) FILTER (id IS NOT NULL) AS ids
    FROM job_adverts
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT search_country, unnest((SELECT list(collection_date) FROM advert_collections)) AS collection_date
    FROM sets
), compared AS (
    SELECT collection_date, search_country, coalesce(ids, []) AS present,
           coalesce(lag(ids) OVER in_order, []) AS previous,
           coalesce(flatten(list(ids) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS ever
    FROM grid LEFT JOIN sets USING (search_country, collection_date)
    WINDOW in_order AS (PARTITION BY search_country ORDER BY collection_date)
)
SELECT collection_date, search_country, len(present) AS listed,
       listed - len(list_intersect(present, ever)) AS new_adverts,
       len(list_intersect(present, previous)) AS continuing,
       listed - new_adverts - continuing AS returned,
       len(previous) - continuing AS removed
FROM compared
