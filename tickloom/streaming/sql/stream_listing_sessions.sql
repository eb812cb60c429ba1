WITH marked AS (
    SELECT lower(asset_id) AS asset_key, event_time, rank,
           event_time - INTERVAL 24 HOURS
               > lag(event_time) OVER (PARTITION BY asset_key ORDER BY event_time) AS returns_now
    FROM $punctual_ticks
), numbered AS (
    SELECT *, count(*) FILTER (returns_now) OVER (PARTITION BY asset_key ORDER BY event_time) AS n
    FROM marked
)
SELECT asset_key AS asset_id, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time, count(*) AS tick_count, min(rank) AS best_rank
FROM numbered
GROUP BY asset_key, n
