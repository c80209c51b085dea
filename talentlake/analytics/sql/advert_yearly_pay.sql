WITH written AS (
    SELECT id, search_country, collection_date, [
        CASE WHEN regexp_full_match(text, '\d{1,3}(,\d{3})+(\.\d+)?') THEN replace(text, ',', '')::DOUBLE
             WHEN regexp_full_match(text, '\d+(\.\d+)?[kK]') THEN text[:-2]::DOUBLE * 1000
             ELSE TRY_CAST(text AS DOUBLE) END
        FOR text IN [trim(salary_min, ' '), trim(salary_max, ' ')]
    ] AS numbers
    FROM job_adverts
    WHERE id IS NOT NULL
), stated AS (
    SELECT id AS advert_id, search_country,
           [amount FOR amount IN numbers IF isfinite(amount) AND amount > 0] AS amounts
    FROM written
    WHERE isfinite(numbers[1]) AND numbers[1] > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY collection_date DESC, amounts[1], amounts[2], search_country
    )
), compared AS (
    SELECT *, median(amounts[1]) OVER (PARTITION BY search_country) AS usual FROM stated
), scaled AS (
    SELECT *, [
        [factor FOR factor IN [1, 220, 0.01::DOUBLE] IF amount * factor BETWEEN usual / 4 AND usual * 4][1]
        FOR amount IN amounts
    ] AS factors, amounts[1] * factors[1] AS low, amounts[2] * factors[2] AS high
    FROM compared
)
SELECT advert_id, search_country, amounts[1] AS stated_min,
       CASE factors[1] WHEN 1 THEN 'yearly' WHEN 220 THEN 'day_rate' WHEN 0.01 THEN 'cents' END AS stated_as,
       if(high < low, high, low) AS yearly_min, if(high < low, low, high) AS yearly_max,
       yearly_min * usd_rate AS yearly_min_usd
FROM scaled LEFT JOIN job_markets USING (search_country)
