-- uses: survey_answers
WITH paid AS (
    SELECT *, median(pay) OVER (PARTITION BY country) AS country_median FROM survey_answers WHERE pay IS NOT NULL
)
SELECT country, language, count(*) AS respondent_count, avg(pay) AS avg_salary, median(pay) AS median_salary,
       median(pay) / min(country_median) AS versus_country
FROM (SELECT *, unnest(used) AS language FROM paid)
GROUP BY ALL
