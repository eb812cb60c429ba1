WITH changes AS (
    SELECT event_time::DATE AS event_date, lower(asset_id) AS asset_id,
           last(change_percent_24h ORDER BY event_time, change_percent_24h) AS change_percent_24h
    FROM $keyed_ticks
    WHERE isfinite(change_percent_24h)
    GROUP BY ALL
)
SELECT event_date, 'best' AS side, asset_id, change_percent_24h,
       rank() OVER (PARTITION BY event_date ORDER BY change_percent_24h DESC) AS mover_rank
FROM changes
QUALIFY mover_rank <= 10
UNION ALL
SELECT event_date, 'worst', asset_id, change_percent_24h,
       rank() OVER (PARTITION BY event_date ORDER BY change_percent_24h) AS mover_rank
FROM changes
QUALIFY mover_rank <= 10
