-- uses: survey_answers
WITH compared AS (
    SELECT country, remote_work, pay / median(pay) OVER (PARTITION BY country, years // 5) AS ratio
    FROM survey_answers
    WHERE pay IS NOT NULL
)
SELECT country, remote_work, count(*) AS respondent_count, quantile_cont(ratio, 0.25) AS p25_ratio,
       median(ratio) AS median_ratio, quantile_cont(ratio, 0.75) AS p75_ratio
FROM compared
WHERE isfinite(ratio) AND ratio > 0
GROUP BY ALL
