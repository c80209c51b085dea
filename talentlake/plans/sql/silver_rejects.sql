-- uses: typed_captures
WITH judged AS (
    SELECT 'job_adverts' AS table_name,
           CASE WHEN row_number() OVER (PARTITION BY advert) > 1 THEN 'duplicate'
                WHEN title IS NULL THEN 'missing_title'
                WHEN company.display_name IS NULL THEN 'missing_company'
                ELSE 'kept' END AS outcome,
           1 AS counted
    FROM job_adverts AS advert
    UNION ALL
    SELECT 'repo_snapshots',
           CASE WHEN NOT is_newest THEN 'superseded'
                WHEN repository_name IS NULL THEN 'missing_name'
                WHEN language IS NULL THEN 'missing_language'
                ELSE 'kept' END,
           1
    FROM typed_captures
    UNION ALL SELECT 'survey_responses', if(responseid IS NULL, 'missing_id', 'kept'), 1 FROM survey_responses
    UNION ALL SELECT 'job_adverts', unnest(['duplicate', 'missing_title', 'missing_company', 'kept']), 0
    UNION ALL SELECT 'repo_snapshots', unnest(['superseded', 'missing_name', 'missing_language', 'kept']), 0
    UNION ALL SELECT 'survey_responses', unnest(['missing_id', 'kept']), 0
)
SELECT table_name, outcome, sum(counted)::BIGINT AS row_count FROM judged GROUP BY ALL
