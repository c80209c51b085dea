-- uses: topic_events
WITH counted AS (
    SELECT event_type, repo_name, true AS archived, false AS overlap FROM event_log
    UNION ALL
    SELECT event_type, repo_name, false, event_id <> '' AND event_id IN (SELECT event_id FROM event_log)
    FROM topic_events
)
SELECT ranking, if(ranking = 'event_types', event_type, repo_name) AS group_name,
       count(*) FILTER (archived) AS archived_count, count(*) FILTER (overlap) AS overlap_count,
       count(*) FILTER (NOT overlap) AS event_count
FROM counted, unnest(['event_types', 'repositories']) AS rankings(ranking)
GROUP BY ALL
