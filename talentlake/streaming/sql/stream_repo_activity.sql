-- uses: topic_events
SELECT repo_name, count(*) AS event_count FROM topic_events GROUP BY ALL
