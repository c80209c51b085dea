-- uses: advert_collections
WITH lives AS (
    SELECT search_country, id, min(collection_no) AS first_no, max(collection_no) AS last_no
    FROM job_adverts JOIN advert_collections USING (collection_date)
    WHERE id IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT search_country, (collection_no - first_no)::INTEGER AS collections_later,
           count(*) AS at_risk, count(*) FILTER (collection_no > last_no) AS closed
    FROM lives JOIN advert_collections ON collection_no BETWEEN first_no + 1 AND last_no + 1
    WHERE first_no > 1
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY search_country ORDER BY collections_later) AS open_share
FROM steps
