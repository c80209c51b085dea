-- uses: topic_events
WITH deliveries AS (
    SELECT *, 0 AS origin FROM event_log
    UNION ALL BY NAME
    SELECT *, 1 AS origin FROM topic_events
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS copies,
           TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS happened_at
    FROM deliveries
    WHERE event_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id ORDER BY origin, created_at, event_type, repo_name, actor_login
    )
)
SELECT event_id, event_type, repo_name, actor_login, happened_at AS created_at, happened_at::DATE AS event_date, copies
FROM kept
