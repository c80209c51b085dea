SELECT * FROM event_log ORDER BY created_at, event_id, event_type, repo_name, actor_login, source LIMIT 100
