-- The collections of adverts, numbered from 1.
SELECT collection_date, row_number() OVER (ORDER BY collection_date) AS collection_no
FROM (SELECT DISTINCT collection_date FROM job_adverts)
