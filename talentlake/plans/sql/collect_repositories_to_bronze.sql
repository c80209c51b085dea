-- uses: repository_records
SELECT id, nullif(name, '') AS name, nullif(full_name, '') AS full_name, nullif(owner.login, '') AS owner_login,
       nullif(language, '') AS language, stargazers_count, forks_count, open_issues_count,
       nullif(created_at, '') AS created_at, nullif(updated_at, '') AS updated_at,
       nullif(pushed_at, '') AS pushed_at, nullif(html_url, '') AS html_url,
       len(topics)::INTEGER AS topic_count, search_language, collection_date
FROM repository_records
