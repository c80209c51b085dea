-- uses: topic_events
SELECT actor_login, repo_name, fork.event_time AS forked_at, min(request.event_time) AS first_request_at,
       min(epoch_us(request.event_time) - epoch_us(fork.event_time)) // 1000000 AS wait_seconds
FROM topic_events AS fork JOIN topic_events AS request USING (actor_login, repo_name)
WHERE fork.event_type = 'ForkEvent' AND request.event_type = 'PullRequestEvent'
  AND request.event_time BETWEEN fork.event_time AND fork.event_time + INTERVAL 604800 SECOND
GROUP BY ALL
