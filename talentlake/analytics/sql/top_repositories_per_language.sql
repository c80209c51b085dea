-- uses: silver_repositories
SELECT language, row_number() OVER (PARTITION BY language ORDER BY stars DESC, repository_id)::INTEGER AS star_rank,
       repository_id, full_name, stars
FROM (SELECT * REPLACE (if(language = 'c#', 'csharp', language) AS language) FROM silver_repositories)
WHERE stars > 10 AND language IN (
    'python', 'java', 'javascript', 'typescript', 'go', 'scala', 'rust', 'kotlin', 'csharp', 'php', 'swift', 'dart'
)
QUALIFY star_rank <= 1000
