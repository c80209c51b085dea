WITH keys AS (
    SELECT 'fact_jobs' AS table_name, 'primary_key' AS constraint_type, job_id::VARCHAR AS key_value FROM warehouse_jobs
    UNION ALL
    SELECT 'dim_' || dimension, 'primary_key', member_id::VARCHAR FROM warehouse_members
    UNION ALL
    SELECT 'dim_' || dimension, 'unique', member_name FROM warehouse_members WHERE member_name IS NOT NULL
)
SELECT *, count(*) AS row_count
FROM keys
GROUP BY table_name, constraint_type, key_value
HAVING count(*) > 1 OR key_value IS NULL
