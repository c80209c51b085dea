-- Every bronze repository capture, converted, and whether it is the newest of its id.
SELECT id AS repository_id,
       trim(name, ' ') AS repository_name,
       trim(full_name, ' ') AS full_name,
       lower(trim(language, ' ')) AS language,
       TRY_CAST(regexp_extract(stargazers_count, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS stars,
       TRY_CAST(regexp_extract(forks_count, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS forks,
       TRY_CAST(regexp_extract(open_issues_count, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS open_issues,
       TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       TRY_CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
       TRY_CAST(pushed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS pushed_at,
       html_url,
       trim(owner.login, ' ') AS owner,
       collection_date, capture_id,
       1 = row_number() OVER (PARTITION BY id ORDER BY collection_date DESC, capture_id DESC) AS is_newest
FROM repo_snapshots
