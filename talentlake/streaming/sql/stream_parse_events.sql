-- uses: topic_events
SELECT event_id, event_type, repo_name, actor_login, created_at, source FROM topic_events
