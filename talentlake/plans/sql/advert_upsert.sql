-- uses: latest_adverts, advert_records
WITH fetched AS (
    SELECT TRY_CAST(regexp_extract(advert ->> 'id', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS advert_id,
           lower(trim(advert ->> 'title', ' ')) AS job_title,
           trim(advert ->> '$.company.display_name', ' ') AS company,
           trim(advert ->> '$.location.display_name', ' ') AS location,
           TRY_CAST(advert ->> 'salary_min' AS DOUBLE) AS salary_min,
           TRY_CAST(advert ->> 'salary_max' AS DOUBLE) AS salary_max,
           collection_date, page_id, list_position
    FROM advert_records
), offered AS (
    SELECT * FROM fetched WHERE advert_id IS NOT NULL AND job_title IS NOT NULL AND company IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM latest_adverts
)
SELECT advert_id, job_title, company, location, salary_min, salary_max, collection_date,
       CASE WHEN count(page_id) OVER advert = 0 THEN 'untouched'
            WHEN page_id IS NULL THEN 'stale'
            WHEN count(page_id) OVER advert = count(*) OVER advert THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM offered
WINDOW advert AS (PARTITION BY advert_id)
QUALIFY 1 = row_number() OVER (PARTITION BY advert_id ORDER BY collection_date DESC, page_id DESC, list_position DESC)
