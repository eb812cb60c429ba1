SELECT snapshot_id, asset_id, event_time::TIMESTAMP AS event_time, change_percent_24h,
       rank() OVER (PARTITION BY snapshot_id ORDER BY change_percent_24h DESC NULLS LAST)
           AS performance_rank
FROM ticks
