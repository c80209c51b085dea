-- uses: dated_events, typed_captures
WITH daily AS (
    SELECT lower(full_name) AS repository, collection_date, language
    FROM typed_captures
    QUALIFY capture_id = max(capture_id) OVER (PARTITION BY lower(full_name), collection_date)
)
SELECT event_date, language, count(*) AS event_count, count(DISTINCT actor_login) AS actor_count
FROM dated_events ASOF LEFT JOIN daily
    ON lower(repo_name) = repository AND strftime(event_date, '%Y%m%d') >= collection_date
GROUP BY ALL
