-- uses: topic_events
SELECT window_start, repo_name, count(DISTINCT event_id) AS event_count, count(DISTINCT actor_login) AS actor_count
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM topic_events
    WHERE repo_name IS NOT NULL AND sent_at <= event_time + INTERVAL 600 SECOND
)
GROUP BY ALL
HAVING count(DISTINCT event_id) >= 10
