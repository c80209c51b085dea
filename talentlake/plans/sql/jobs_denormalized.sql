-- uses: named_facts
SELECT job_id, job_title, company, location, source, category,
       if(isnan(salary_min), NULL, salary_min) AS salary_min, if(isnan(salary_max), NULL, salary_max) AS salary_max,
       contract_type, contract_time, created_at
FROM named_facts
