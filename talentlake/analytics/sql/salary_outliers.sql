-- uses: latest_adverts
WITH compared AS (
    SELECT advert_id, search_country, salary_min, salary_max,
           median(salary_min) FILTER (salary_min > 0) OVER (PARTITION BY search_country) AS country_median
    FROM latest_adverts
    WHERE isfinite(salary_min)
)
SELECT *, CASE WHEN salary_min <= 0 THEN 'not_positive'
               WHEN salary_min < country_median / 4 THEN 'too_low'
               WHEN salary_min > country_median * 4 THEN 'too_high'
               WHEN salary_max < salary_min THEN 'inverted' END AS reason
FROM compared
WHERE reason IS NOT NULL
