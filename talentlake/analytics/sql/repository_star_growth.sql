-- uses: typed_captures
WITH readings AS (
    SELECT repository_id, try_strptime(collection_date, '%Y%m%d')::DATE AS collected_on,
           arg_max(stars, capture_id) AS stars
    FROM typed_captures
    WHERE repository_id IS NOT NULL AND stars IS NOT NULL AND length(collection_date) = 8 AND collected_on IS NOT NULL
    GROUP BY ALL
)
SELECT *, stars::BIGINT - lag(stars) OVER in_order AS stars_gained,
       (collected_on - lag(collected_on) OVER in_order)::INTEGER AS days_between,
       stars_gained / days_between AS stars_per_day
FROM readings
WINDOW in_order AS (PARTITION BY repository_id ORDER BY collected_on)
