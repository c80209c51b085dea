-- Every message, with its value as `body` if that is a JSON object.
SELECT message_offset, sent_at, value,
       CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
FROM (SELECT *, TRY(decode(value)) AS text FROM event_messages)
