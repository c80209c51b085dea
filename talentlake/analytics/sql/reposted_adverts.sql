-- uses: latest_adverts
WITH chained AS (
    SELECT advert_id, created_at, [job_title, lower(company), lower(location)] AS vacancy,
           lag(advert_id) OVER in_order AS previous_id,
           epoch_us(created_at) - epoch_us(lag(created_at) OVER in_order) AS gap,
           coalesce(gap <= 5184000000000, false) AS is_repost
    FROM latest_adverts
    WHERE created_at IS NOT NULL AND job_title <> '' AND company <> '' AND location <> ''
    WINDOW in_order AS (PARTITION BY job_title, lower(company), lower(location) ORDER BY created_at, advert_id)
)
SELECT advert_id, previous_id,
       last_value(if(is_repost, NULL, advert_id) IGNORE NULLS)
           OVER (PARTITION BY vacancy ORDER BY created_at, advert_id) AS original_id,
       gap // 1000000 AS gap_seconds
FROM chained
QUALIFY is_repost
