-- uses: named_facts
SELECT grouping(category, contract_type, contract_time)::INTEGER AS rolled_up, category, contract_type, contract_time,
       count(*) AS job_count, count(DISTINCT company_id) AS company_count,
       avg(salary_min) FILTER (isfinite(salary_min)) AS avg_salary_min
FROM named_facts
GROUP BY CUBE (category, contract_type, contract_time)
HAVING count(*) > 0
