SELECT responseid AS developer_id,
       trim(country, ' ') AS country,
       trim(employment, ' ') AS employment,
       trim(remotework, ' ') AS remote_work,
       trim(devtype, ' ') AS dev_type,
       trim(yearscodepro, ' ') AS years_code_pro,
       TRY_CAST(convertedcompyearly AS DOUBLE) AS salary_yearly,
       languagehaveworkedwith AS languages_used,
       languagewanttoworkwith AS languages_wanted,
       trim(industry, ' ') AS industry,
       'stackoverflow' AS source
FROM survey_responses
WHERE responseid IS NOT NULL
