WITH readings AS (
    SELECT id AS advert_id, collection_date, min(pay) AS salary_min
    FROM (SELECT id, collection_date, TRY_CAST(salary_min AS DOUBLE) AS pay FROM job_adverts)
    WHERE id IS NOT NULL AND isfinite(pay) AND pay > 0
    GROUP BY ALL
)
SELECT later.*, earlier.collection_date AS previous_date, earlier.salary_min AS previous_min,
       later.salary_min / earlier.salary_min - 1 AS change
FROM readings AS later ASOF JOIN readings AS earlier
    ON later.advert_id = earlier.advert_id AND later.collection_date > earlier.collection_date
WHERE later.salary_min <> earlier.salary_min
