-- uses: jobs_denormalized
SELECT * FROM jobs_denormalized ORDER BY ALL LIMIT 10
