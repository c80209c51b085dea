SELECT ranking, group_name, count(*) AS event_count,
       rank() OVER (PARTITION BY ranking ORDER BY count(*) DESC) AS count_rank
FROM (
    SELECT unnest(['event_types', 'repositories']) AS ranking, unnest([event_type, repo_name]) AS group_name
    FROM event_log
)
GROUP BY ranking, group_name
