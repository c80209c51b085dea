WITH located AS (
    SELECT id, search_country, trim(location.display_name, ' ') AS spelling,
           trim(regexp_replace(lower(spelling), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ') AS place,
           nullif(trim(location.area[1], ' '), '') AS country,
           CASE WHEN country IS NOT NULL THEN nullif(trim(location.area[2], ' '), '') END AS region,
           CASE WHEN region IS NOT NULL THEN nullif(trim(location.area[3], ' '), '') END AS town
    FROM job_adverts
    WHERE location.display_name IS NOT NULL
), spellings AS (
    SELECT search_country, place, spelling, count(DISTINCT id) AS advert_count FROM located GROUP BY ALL
), paths AS (
    SELECT DISTINCT ON (search_country, place) search_country, place, country, region, town
    FROM located
    WHERE country IS NOT NULL AND place <> ''
    GROUP BY search_country, place, country, region, town
    ORDER BY search_country, place, count(*) DESC, country, region, town
)
SELECT search_country, spelling AS location,
       first_value(spelling) OVER (PARTITION BY search_country, place ORDER BY advert_count DESC, spelling)
           AS canonical_location,
       country, region, town, advert_count
FROM spellings LEFT JOIN paths USING (search_country, place)
