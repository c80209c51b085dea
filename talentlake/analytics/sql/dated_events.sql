-- The archived events whose time can be read, with their UTC day.
SELECT *, (TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS event_date
FROM event_log
WHERE event_date IS NOT NULL
