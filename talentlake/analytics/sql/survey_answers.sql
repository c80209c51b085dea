-- Silver responses with their language lists split, their years as a number, and their pay if it is a real amount.
-- uses: silver_survey
SELECT *,
       list_sort(list_distinct([
           trim(entry, ' ') FOR entry IN string_split(lower(coalesce(languages_used, '')), ';')
           IF trim(entry, ' ') NOT IN ('', 'na')
       ])) AS used,
       list_sort(list_distinct([
           trim(entry, ' ') FOR entry IN string_split(lower(coalesce(languages_wanted, '')), ';')
           IF trim(entry, ' ') NOT IN ('', 'na')
       ])) AS wanted,
       CASE years_code_pro WHEN 'Under 1 year' THEN 0 WHEN 'Over 50 years' THEN 51
                           ELSE TRY_CAST(regexp_extract(years_code_pro, '^\d{1,2}$') AS INTEGER) END AS years,
       CASE WHEN isfinite(salary_yearly) AND salary_yearly > 0 THEN salary_yearly END AS pay
FROM silver_survey
