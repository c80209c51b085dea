-- The different pushes and pull requests of each person in each repository.
SELECT repo_name, actor_login, count(DISTINCT event_id) AS contributions
FROM event_log
WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND repo_name IS NOT NULL AND NOT ends_with(actor_login, '[bot]')
GROUP BY ALL
