-- uses: topic_events
SELECT event_id, event_type, repo_name, actor_login, created_at, source, message_offset
FROM topic_events
WHERE event_id <> ''
QUALIFY message_offset = min(message_offset) OVER (PARTITION BY event_id)
