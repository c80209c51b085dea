-- Lists every subset of every response, which only short lists allow.
-- uses: survey_answers
WITH RECURSIVE subsets AS (
    SELECT used, [unnest(used)] AS members FROM survey_answers
    UNION ALL
    SELECT used, list_append(members, added)
    FROM (SELECT *, unnest(used) AS added FROM subsets)
    WHERE added > members[-1]
), counted AS (
    SELECT members, count(*) AS responses, (SELECT count(*) FROM survey_answers WHERE len(used) > 0) AS total
    FROM subsets
    GROUP BY members
)
SELECT array_to_string(stack.members, ';') AS languages, len(stack.members)::INTEGER AS stack_size,
       stack.responses AS respondent_count, stack.responses / stack.total AS support,
       min(stack.responses / stack.total) / product(single.responses / single.total) AS lift
FROM (SELECT *, unnest(members) AS language FROM counted WHERE len(members) > 1 AND responses * 100 >= total) AS stack
JOIN counted AS single ON single.members = [stack.language]
GROUP BY 1, 2, 3, 4
