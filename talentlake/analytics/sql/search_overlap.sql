WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY search_query) AS adverts
    FROM (SELECT DISTINCT search_query, id FROM job_adverts WHERE id IS NOT NULL)
)
SELECT a.search_query AS query_a, b.search_query AS query_b, a.adverts AS adverts_a, b.adverts AS adverts_b,
       count(*) AS shared_adverts, count(*) / (a.adverts + b.adverts - count(*)) AS overlap
FROM found AS a JOIN found AS b ON a.id = b.id AND a.search_query < b.search_query
GROUP BY 1, 2, 3, 4
