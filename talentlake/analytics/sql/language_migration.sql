-- uses: survey_answers
WITH leaving AS (
    SELECT *, count(*) OVER (PARTITION BY from_language) AS leaver_count
    FROM (SELECT used, wanted, unnest(used) AS from_language FROM survey_answers WHERE len(wanted) > 0)
    WHERE from_language NOT IN wanted
)
SELECT from_language, to_language, count(*) AS mover_count, leaver_count, count(*) / leaver_count AS mover_share
FROM (SELECT *, unnest(wanted) AS to_language FROM leaving)
WHERE to_language NOT IN used
GROUP BY from_language, to_language, leaver_count
