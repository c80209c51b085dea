WITH mentions AS (
    SELECT collection_date, id,
           unnest(regexp_split_to_array(concat_ws(' ', title, description), '[^\p{L}0-9+#]')) AS word
    FROM job_adverts
    WHERE id IS NOT NULL
), counts AS (
    SELECT collection_date, language, count(DISTINCT id) AS mentioning
    FROM mentions JOIN language_names ON spelling = lower(word)
    GROUP BY ALL
)
SELECT collection_date, language, coalesce(mentioning, 0) AS advert_count, listed_adverts,
       advert_count / listed_adverts AS advert_share
FROM (SELECT collection_date, count(DISTINCT id) AS listed_adverts FROM job_adverts WHERE id IS NOT NULL GROUP BY 1)
CROSS JOIN (SELECT DISTINCT language FROM counts)
LEFT JOIN counts USING (collection_date, language)
