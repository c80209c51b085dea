-- uses: advert_collections
WITH listings AS (
    SELECT DISTINCT id, collection_date, collection_no
    FROM job_adverts JOIN advert_collections USING (collection_date)
    WHERE id IS NOT NULL
), marked AS (
    SELECT *,
           lag(collection_no) OVER (PARTITION BY id ORDER BY collection_no) IS DISTINCT FROM collection_no - 1 AS opens
    FROM listings
), aged AS (
    SELECT *, collection_no + 1 - max(collection_no) FILTER (opens) OVER (PARTITION BY id ORDER BY collection_no) AS age
    FROM marked
)
SELECT id AS advert_id, min(collection_date) AS first_seen, max(collection_date) AS last_seen,
       count(*) AS collections_listed, count(*) FILTER (opens) AS spell_count, max(age) AS longest_spell,
       max(collection_date) = (SELECT max(collection_date) FROM job_adverts) AS still_listed
FROM aged
GROUP BY id
