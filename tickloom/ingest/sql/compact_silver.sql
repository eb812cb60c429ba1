-- Leaves out the two file counts.
SELECT coalesce(strftime(event_time, '%Y%m%d'), 'unknown') AS date_key, count(*) AS row_count,
       count(DISTINCT snapshot_id) AS snapshot_count, count(DISTINCT asset_id) AS asset_count,
       min(event_time)::TIMESTAMP AS first_event_time, max(event_time)::TIMESTAMP AS last_event_time
FROM $all_ticks
GROUP BY ALL
