-- uses: named_facts
SELECT location, row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, company)::INTEGER AS employer_rank,
       company, count(*) AS job_count, count(*) / sum(count(*)) OVER (PARTITION BY location) AS job_share
FROM named_facts
WHERE location IS NOT NULL AND company IS NOT NULL
GROUP BY location, company
QUALIFY employer_rank <= 3
