-- uses: topic_events, silver_repositories
WITH catalogue AS (
    SELECT lower(full_name) AS repository, language
    FROM silver_repositories
    QUALIFY 1 = row_number() OVER (PARTITION BY lower(full_name) ORDER BY repository_id DESC NULLS LAST)
)
SELECT language, event_type, count(*) AS event_count
FROM topic_events LEFT JOIN catalogue ON repository = lower(repo_name)
GROUP BY ALL
