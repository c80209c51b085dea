-- uses: advert_records
SELECT CASE WHEN regexp_full_match(advert ->> 'id', ' *[+-]?\d+ *') THEN TRY_CAST(advert ->> 'id' AS BIGINT) END AS id,
       nullif(advert ->> 'title', '') AS title,
       nullif(advert ->> 'description', '') AS description,
       nullif(advert ->> '$.company.display_name', '') AS company,
       nullif(advert ->> '$.location.display_name', '') AS location,
       nullif(advert ->> '$.category.label', '') AS category,
       TRY_CAST(advert ->> 'salary_min' AS DOUBLE) AS salary_min,
       TRY_CAST(advert ->> 'salary_max' AS DOUBLE) AS salary_max,
       nullif(advert ->> 'contract_type', '') AS contract_type,
       nullif(advert ->> 'contract_time', '') AS contract_time,
       nullif(advert ->> 'created', '') AS created,
       search_country, search_query, collection_date
FROM advert_records
