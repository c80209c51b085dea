-- uses: typed_adverts
SELECT * EXCLUDE (search_query)
FROM typed_adverts
WHERE advert_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY advert_id
    ORDER BY collection_date DESC, search_query, job_title, company, location, category, salary_min, salary_max,
             contract_type, contract_time, created_at, description, search_country
)
