-- uses: topic_events
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY actor_login ORDER BY event_time)
                           + INTERVAL 1800 SECOND AS pause
    FROM topic_events
    WHERE event_time IS NOT NULL AND actor_login IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY actor_login ORDER BY event_time) AS session_no FROM marked
)
SELECT actor_login, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_type = 'PushEvent') AS push_count
FROM numbered
GROUP BY actor_login, session_no
