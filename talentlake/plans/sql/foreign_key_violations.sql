SELECT *
FROM (
    SELECT job_id, unnest(['company', 'location', 'source', 'category']) AS dimension,
           unnest([company_id, location_id, source_id, category_id]) AS missing_id
    FROM warehouse_jobs
) AS used
WHERE missing_id IS NOT NULL AND NOT EXISTS (
    FROM warehouse_members AS stored WHERE stored.dimension = used.dimension AND stored.member_id = used.missing_id
)
