-- uses: jobs_by_location, salary_by_category, language_popularity, developer_salary_by_country
SELECT 'salary_by_category' AS gold_table, category AS group_name, job_count AS row_count,
       avg_salary_min AS avg_value, avg_salary_max AS avg_upper, min_salary AS min_value, max_salary AS max_value
FROM salary_by_category
UNION ALL
SELECT 'jobs_by_location', location, job_count, NULL, NULL, NULL, NULL FROM jobs_by_location
UNION ALL
SELECT 'language_popularity', language, repo_count, avg_stars, NULL, NULL, max_stars FROM language_popularity
UNION ALL
SELECT 'developer_salary_by_country', country, developer_count, avg_salary_yearly, NULL, NULL, NULL
FROM developer_salary_by_country
