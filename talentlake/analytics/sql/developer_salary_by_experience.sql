-- uses: survey_answers
SELECT country, dev_type, years // 5 * 5 AS years_from, count(*) AS respondent_count,
       quantile_cont(pay, 0.25) AS p25_salary, median(pay) AS median_salary, quantile_cont(pay, 0.75) AS p75_salary
FROM survey_answers
WHERE pay IS NOT NULL
GROUP BY ALL
