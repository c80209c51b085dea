-- uses: decoded_messages
SELECT message_offset, sent_at AT TIME ZONE 'UTC' AS sent_at,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            ELSE 'missing_id' END AS reason,
       octet_length(value)::INTEGER AS byte_count
FROM decoded_messages
WHERE (body ->> 'event_id') IS NULL
