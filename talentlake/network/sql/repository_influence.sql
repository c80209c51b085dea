-- uses: contributors
WITH RECURSIVE arcs AS (
    SELECT *, count(*) OVER (PARTITION BY giver) AS degree
    FROM (
        SELECT unnest(['a' || actor_login, 'r' || repo_name]) AS giver,
               unnest(['r' || repo_name, 'a' || actor_login]) AS taker
        FROM contributors
    )
), scores AS (
    SELECT DISTINCT 0 AS iteration, giver AS node, degree AS links, 1::DOUBLE AS score FROM arcs
    UNION ALL
    SELECT iteration + 1, taker, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN arcs ON giver = node
    WHERE iteration < 20
    GROUP BY iteration, taker
)
SELECT node[2:] AS repo_name, links AS contributor_count, score AS influence
FROM scores
WHERE iteration = 20 AND starts_with(node, 'r')
