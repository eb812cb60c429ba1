SELECT asset_id,
       CASE WHEN asset_id IN (SELECT asset_id FROM asset_history) THEN 'closed_only'
            WHEN trim(lower(asset_id), ' ')
                 IN (SELECT trim(lower(asset_id), ' ') FROM asset_history) THEN 'other_spelling'
            ELSE 'unknown' END AS reason,
       count(*) AS lost_rows, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM $stage_prices ANTI JOIN $current_versions USING (asset_id)
GROUP BY asset_id
