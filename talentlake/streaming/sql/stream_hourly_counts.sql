-- uses: topic_events
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS event_count,
       count(*) FILTER (delay > 600) AS late_count, max(delay) AS max_delay_seconds
FROM (SELECT *, (floor(epoch(sent_at)) - floor(epoch(event_time)))::BIGINT AS delay FROM topic_events)
WHERE event_time IS NOT NULL
GROUP BY ALL
