-- Each table gets one extra row of nulls, so that an empty table still lists its columns.
WITH adverts AS (
    SELECT * EXCLUDE (id, company, location, category), company.display_name AS "company.display_name",
           location.display_name AS "location.display_name", category.label AS "category.label"
    FROM job_adverts
    UNION ALL BY NAME SELECT NULL AS title
), captures AS (
    SELECT * EXCLUDE (capture_id, id, owner, topics), owner.login AS "owner.login" FROM repo_snapshots
    UNION ALL BY NAME SELECT NULL AS name
), responses AS (
    SELECT * EXCLUDE (responseid) FROM survey_responses
    UNION ALL BY NAME SELECT NULL AS country
), cells AS (
    SELECT 'job_adverts' AS table_name, * FROM adverts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'repo_snapshots', * FROM captures UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'survey_responses', * FROM responses UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(*) - count(cell) - 1 AS null_count,
       count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (regexp_full_match(cell, ' *[+-]?\d{1,18} *')) AS integer_count,
       count(*) FILTER (regexp_full_match(cell, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')) AS number_count,
       CASE count(cell) WHEN 0 THEN 'string' WHEN integer_count THEN 'bigint' WHEN number_count THEN 'double'
                        ELSE 'string' END AS inferred_type
FROM cells
GROUP BY table_name, column_name
