-- uses: typed_captures, repository_records
SELECT repository_id, full_name, language, stars, forks, collection_date, page_id
FROM (
    SELECT * FROM typed_captures WHERE is_newest
    UNION ALL BY NAME
    SELECT id AS repository_id, trim(full_name, ' ') AS full_name, lower(trim(language, ' ')) AS language,
           TRY_CAST(stargazers_count AS INTEGER) AS stars, TRY_CAST(forks_count AS INTEGER) AS forks,
           collection_date, page_id, list_position
    FROM repository_records
)
WHERE repository_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY repository_id ORDER BY collection_date DESC, page_id DESC, list_position DESC
)
