-- uses: contributors
WITH ordered AS (
    SELECT *, row_number() OVER by_work AS place, sum(contributions) OVER by_work AS so_far,
           sum(contributions) OVER (PARTITION BY repo_name) AS total
    FROM contributors
    WINDOW by_work AS (PARTITION BY repo_name ORDER BY contributions DESC, actor_login)
)
SELECT repo_name, count(*) AS contributor_count, sum(contributions)::BIGINT AS contribution_count,
       arg_min(actor_login, place) AS top_actor, max(contributions) / sum(contributions) AS top_share,
       min(place) FILTER (2 * so_far > total) AS core_size
FROM ordered
GROUP BY ALL
