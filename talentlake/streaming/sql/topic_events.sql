-- The messages that are events, with their time where it can be read.
-- uses: decoded_messages
SELECT message_offset, sent_at AT TIME ZONE 'UTC' AS sent_at,
       body ->> 'event_id' AS event_id, body ->> 'event_type' AS event_type, body ->> 'repo_name' AS repo_name,
       body ->> 'actor_login' AS actor_login, body ->> 'created_at' AS created_at, body ->> 'source' AS source,
       TRY_CAST(body ->> 'created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time
FROM decoded_messages
WHERE (body ->> 'event_id') IS NOT NULL
