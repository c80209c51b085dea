WITH stretches AS (
    SELECT id, trim(company.display_name, ' ') AS employer, unnest([0, 1, 2, 3]) AS depth,
           [nullif(trim(place, ' '), '') FOR place IN coalesce(location.area, [])] AS path
    FROM job_adverts
    WHERE id IS NOT NULL
)
SELECT depth, path[:depth][1] AS country, path[:depth][2] AS region, path[:depth][3] AS town,
       count(DISTINCT id) AS advert_count, count(DISTINCT employer) AS company_count
FROM stretches
WHERE list_count(path[:depth]) = depth
GROUP BY ALL
