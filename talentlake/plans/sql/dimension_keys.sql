-- New names are numbered in code-point order.
-- uses: silver_jobs
WITH known AS (
    SELECT dimension, member_name, min(member_id) AS previous_id
    FROM warehouse_members
    WHERE member_id IS NOT NULL AND member_name IS NOT NULL
    GROUP BY ALL
), incoming AS (
    SELECT DISTINCT dimension, member_name
    FROM silver_jobs UNPIVOT (member_name FOR dimension IN (company, location, source, category))
), last_ids AS (
    SELECT dimension, max(member_id) AS last_id FROM warehouse_members GROUP BY ALL
)
SELECT *, previous_id AS member_id FROM known
UNION ALL
SELECT dimension, member_name, NULL,
       coalesce(last_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY member_name)
FROM incoming ANTI JOIN known USING (dimension, member_name) LEFT JOIN last_ids USING (dimension)
