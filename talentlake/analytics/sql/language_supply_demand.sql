-- uses: silver_repositories, silver_survey
WITH mentions AS (
    SELECT 'advert' AS kind, id AS who,
           unnest(regexp_split_to_array(concat_ws(' ', title, description), '[^\p{L}0-9+#]')) AS text
    FROM job_adverts
    UNION ALL
    SELECT 'repository', row_number() OVER (), language FROM silver_repositories
    UNION ALL
    SELECT 'developer', who, unnest(string_split(languages_used, ';'))
    FROM (SELECT row_number() OVER () AS who, languages_used FROM silver_survey)
)
SELECT language,
       count(DISTINCT who) FILTER (kind = 'advert') AS advert_count,
       count(DISTINCT who) FILTER (kind = 'repository') AS repo_count,
       count(DISTINCT who) FILTER (kind = 'developer') AS developer_count,
       advert_count / nullif(developer_count, 0) AS adverts_per_developer
FROM language_names LEFT JOIN mentions ON spelling = lower(trim(text, ' '))
GROUP BY language
