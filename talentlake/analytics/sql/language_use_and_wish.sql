-- uses: survey_answers
SELECT language,
       count(*) FILTER (language IN used) AS user_count,
       count(*) FILTER (language IN wanted) AS wanted_count,
       count(*) FILTER (language IN used AND language IN wanted) AS staying_count,
       wanted_count - staying_count AS newcomer_count,
       user_count / (SELECT nullif(count(*), 0) FROM survey_answers WHERE len(used) > 0) AS usage_share,
       staying_count / nullif(user_count, 0) AS retention
FROM (SELECT used, wanted, unnest(list_distinct(used || wanted)) AS language FROM survey_answers)
GROUP BY language
