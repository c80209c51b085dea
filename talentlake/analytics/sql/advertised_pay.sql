-- The current adverts that state a real amount in a listed market, in US dollars.
-- uses: latest_adverts
SELECT *, salary_min * usd_rate AS usd
FROM latest_adverts JOIN job_markets USING (search_country)
WHERE isfinite(usd) AND usd > 0
