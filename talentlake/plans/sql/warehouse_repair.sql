WITH named AS (
    SELECT dimension, member_id, min(member_name) AS member_name
    FROM warehouse_members
    WHERE member_id IS NOT NULL AND member_name IS NOT NULL
    GROUP BY ALL
), kept AS (
    SELECT *, min(member_id) OVER (PARTITION BY dimension, member_name) AS kept_id FROM named
), repointed AS (
    SELECT DISTINCT job_id AS previous_id, job_title,
           (SELECT kept_id FROM kept WHERE dimension = 'company' AND member_id = job.company_id) AS company_id,
           (SELECT kept_id FROM kept WHERE dimension = 'location' AND member_id = job.location_id) AS location_id,
           (SELECT kept_id FROM kept WHERE dimension = 'source' AND member_id = job.source_id) AS source_id,
           (SELECT kept_id FROM kept WHERE dimension = 'category' AND member_id = job.category_id) AS category_id,
           salary_min, salary_max, contract_type, contract_time, created_at
    FROM warehouse_jobs AS job
), placed AS (
    SELECT *, row_number() OVER (
        ORDER BY previous_id, job_title, company_id, location_id, source_id, category_id,
                 salary_min, salary_max, contract_type, contract_time, created_at
    ) AS place
    FROM repointed
), judged AS (
    SELECT *, previous_id IS NULL OR place > min(place) OVER (PARTITION BY previous_id) AS displaced FROM placed
)
SELECT CASE WHEN displaced
            THEN coalesce(max(previous_id) OVER (), 0) + row_number() OVER (PARTITION BY displaced ORDER BY place)
            ELSE previous_id END AS job_id,
       * EXCLUDE (place, displaced)
FROM judged
