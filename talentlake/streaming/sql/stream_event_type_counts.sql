-- uses: topic_events
SELECT event_type, count(*) AS event_count FROM topic_events GROUP BY ALL
