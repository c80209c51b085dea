-- uses: dated_events
WITH daily AS (
    SELECT event_date, repo_name, count(DISTINCT actor_login) AS watchers
    FROM dated_events
    WHERE event_type = 'WatchEvent' AND repo_name IS NOT NULL AND actor_login IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(earlier.watchers), 0)::BIGINT AS prior_watchers,
           7 * today.watchers - prior_watchers AS surge
    FROM daily AS today LEFT JOIN daily AS earlier
        ON earlier.repo_name = today.repo_name AND today.event_date - earlier.event_date BETWEEN 1 AND 7
    GROUP BY 1, 2, 3
)
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY surge DESC, repo_name)::INTEGER AS trend_rank,
       repo_name, watchers, prior_watchers, surge
FROM compared
WHERE surge > 0
QUALIFY trend_rank <= 10
