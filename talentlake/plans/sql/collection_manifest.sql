-- uses: advert_records, repository_records
WITH tallies AS (
    SELECT 'adzuna' AS source, collection_date, search_country, search_query AS search_term, 1 AS pages,
           CASE WHEN http_status = 200 AND json_valid(body) THEN (json_type(body) <> 'OBJECT')::INTEGER
                ELSE 1 END AS failed,
           0 AS records
    FROM advert_pages
    UNION ALL
    SELECT 'adzuna', collection_date, search_country, search_query, 0, 0, 1 FROM advert_records
    UNION ALL
    SELECT 'adzuna', collection_date, country,
           unnest(['data engineer', 'data analyst', 'data scientist', 'software engineer',
                   'backend developer', 'python developer', 'machine learning engineer']), 0, 0, 0
    FROM (SELECT DISTINCT collection_date, unnest(['fr', 'gb', 'de', 'nl', 'be', 'us']) AS country FROM advert_pages)
    UNION ALL
    SELECT 'github', collection_date, NULL, search_language, 1,
           (http_status IS DISTINCT FROM 200 OR body IS NULL)::INTEGER, 0
    FROM repo_pages
    UNION ALL
    SELECT 'github', collection_date, NULL, search_language, 0, 0, 1 FROM repository_records
    UNION ALL
    SELECT 'github', collection_date, NULL,
           unnest(['python', 'java', 'javascript', 'typescript', 'go', 'scala',
                   'rust', 'kotlin', 'csharp', 'php', 'swift', 'dart']), 0, 0, 0
    FROM (SELECT DISTINCT collection_date FROM repo_pages)
)
SELECT source, collection_date, search_country, search_term,
       sum(pages)::BIGINT AS page_count, sum(failed)::BIGINT AS failed_pages, sum(records)::BIGINT AS record_count
FROM tallies
GROUP BY ALL
