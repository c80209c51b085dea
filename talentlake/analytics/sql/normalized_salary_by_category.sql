-- uses: advertised_pay
SELECT category, count(*) AS advert_count, avg(usd) AS avg_usd, quantile_cont(usd, 0.25) AS p25_usd,
       median(usd) AS median_usd, quantile_cont(usd, 0.75) AS p75_usd, quantile_cont(usd, 0.9) AS p90_usd
FROM advertised_pay
GROUP BY ALL
