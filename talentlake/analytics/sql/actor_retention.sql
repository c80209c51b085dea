-- uses: dated_events
WITH weeks AS (
    SELECT actor_login, date_trunc('week', event_date)::DATE AS week,
           date_trunc('week', min(event_date) OVER (PARTITION BY actor_login))::DATE AS cohort_week
    FROM dated_events
    WHERE NOT ends_with(actor_login, '[bot]')
), cohorts AS (
    SELECT cohort_week, count(DISTINCT actor_login) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(DISTINCT actor_login) AS active_actors,
       cohort_size, active_actors / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
