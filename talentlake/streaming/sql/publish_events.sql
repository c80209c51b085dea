SELECT id AS event_id, type AS event_type, repo.name AS repo_name, actor.login AS actor_login, created_at,
       polled_at AT TIME ZONE 'UTC' AS collected_at
FROM polled_events
