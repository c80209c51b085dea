-- The different bronze adverts that have a title and a company, converted.
SELECT id AS advert_id,
       lower(trim(title, ' ')) AS job_title,
       trim(company.display_name, ' ') AS company,
       trim(location.display_name, ' ') AS location,
       trim(category.label, ' ') AS category,
       TRY_CAST(salary_min AS DOUBLE) AS salary_min,
       TRY_CAST(salary_max AS DOUBLE) AS salary_max,
       trim(contract_type, ' ') AS contract_type,
       trim(contract_time, ' ') AS contract_time,
       TRY_CAST(created AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       description, search_country, collection_date, search_query
FROM (SELECT DISTINCT * FROM job_adverts WHERE title IS NOT NULL AND company.display_name IS NOT NULL)
