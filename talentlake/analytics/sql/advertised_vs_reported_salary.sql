-- uses: advertised_pay, survey_answers
SELECT search_country, country_name, coalesce(adverts, 0) AS advert_count, advertised_median,
       coalesce(respondents, 0) AS respondent_count, reported_median, advertised_median / reported_median AS ratio
FROM job_markets
LEFT JOIN (
    SELECT search_country, count(*) AS adverts, median(usd) AS advertised_median FROM advertised_pay GROUP BY ALL
) USING (search_country)
LEFT JOIN (
    SELECT country AS country_name, count(pay) AS respondents, median(pay) AS reported_median
    FROM survey_answers
    GROUP BY ALL
) USING (country_name)
