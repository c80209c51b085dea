WITH participants AS (
    SELECT *, count(*) OVER (PARTITION BY repo_name) AS size
    FROM (
        SELECT DISTINCT repo_name, actor_login FROM event_log
        WHERE repo_name IS NOT NULL AND NOT ends_with(actor_login, '[bot]')
    )
), related AS (
    SELECT a.repo_name, b.repo_name AS related_repo, count(*) AS shared_actors,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM participants AS a JOIN participants AS b ON a.actor_login = b.actor_login AND a.repo_name <> b.repo_name
    GROUP BY a.repo_name, b.repo_name, a.size, b.size
    HAVING count(*) >= 2
)
SELECT repo_name,
       row_number() OVER (PARTITION BY repo_name ORDER BY similarity DESC, related_repo)::INTEGER AS related_rank,
       related_repo, shared_actors, similarity
FROM related
QUALIFY related_rank <= 5
