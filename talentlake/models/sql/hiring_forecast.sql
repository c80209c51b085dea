-- uses: advert_collections
WITH finds AS (
    SELECT search_country, search_query, collection_no, id
    FROM job_adverts JOIN advert_collections USING (collection_date)
    UNION ALL
    SELECT *, unnest((SELECT list(collection_no) FROM advert_collections)), NULL
    FROM (SELECT DISTINCT search_country, search_query FROM job_adverts)
), series AS (
    SELECT search_country, search_query, collection_no, count(DISTINCT id) AS found FROM finds GROUP BY ALL
), lines AS (
    SELECT search_country, search_query, count(*) AS n, arg_max(found, collection_no) AS last_adverts,
           regr_intercept(found, collection_no) AS intercept, regr_slope(found, collection_no) AS slope
    FROM series
    GROUP BY ALL
)
SELECT search_country, search_query, horizon, last_adverts,
       if(n = 1, last_adverts, greatest(intercept + slope * (n + horizon), 0)) AS forecast_adverts
FROM (SELECT *, unnest([1, 2, 3, 4]) AS horizon FROM lines)
