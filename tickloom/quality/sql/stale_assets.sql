SELECT * EXCLUDE (clock), (epoch_us(clock) - epoch_us(last_processed_at)) / 3600e6 AS age_hours,
       CASE WHEN age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
           AS status
FROM (
    SELECT asset_id, max(processed_at)::TIMESTAMP AS last_processed_at,
           max(event_time)::TIMESTAMP AS last_event_time,
           (SELECT max(processed_at) FROM ticks) AS clock
    FROM ticks
    WHERE asset_id <> ''
    GROUP BY asset_id
)
