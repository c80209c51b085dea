-- uses: typed_adverts
SELECT job_title, company, location, salary_min, salary_max, category, contract_type, contract_time,
       created_at, 'adzuna' AS source
FROM typed_adverts
