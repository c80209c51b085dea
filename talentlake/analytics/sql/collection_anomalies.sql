-- uses: advert_collections
WITH grid AS (
    SELECT search_country, search_query,
           unnest((SELECT list(collection_date) FROM advert_collections)) AS collection_date
    FROM (SELECT DISTINCT search_country, search_query FROM job_adverts)
), counts AS (
    SELECT search_country, search_query, collection_date, count(DISTINCT id) AS found_adverts
    FROM grid LEFT JOIN job_adverts USING (search_country, search_query, collection_date)
    GROUP BY ALL
), compared AS (
    SELECT *, avg(found_adverts) OVER (
        PARTITION BY search_country, search_query ORDER BY collection_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS expected_adverts
    FROM counts
)
SELECT *, (found_adverts - expected_adverts) / sqrt(expected_adverts + 1) AS deviation,
       CASE WHEN deviation < -3 AND found_adverts * 1.5 < expected_adverts THEN 'drop'
            WHEN deviation > 3 AND found_adverts > expected_adverts * 1.5 THEN 'spike' END AS anomaly
FROM compared
