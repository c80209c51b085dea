-- uses: named_facts
WITH counted AS (
    SELECT category, date_trunc('month', TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS month_start,
           count(*) AS jobs
    FROM named_facts
    GROUP BY ALL
), grid AS (
    SELECT category, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM counted
    GROUP BY category
), filled AS (
    SELECT grid.*, coalesce(jobs, 0) AS job_count
    FROM grid LEFT JOIN counted
        ON grid.category IS NOT DISTINCT FROM counted.category AND grid.month_start = counted.month_start
)
SELECT *, job_count / nullif(lag(job_count) OVER in_order, 0) AS growth,
       avg(job_count) OVER (in_order ROWS 2 PRECEDING) AS avg_3_months
FROM filled
WINDOW in_order AS (PARTITION BY category ORDER BY month_start)
