SELECT snapshot_id, status, event_time,
       strftime(event_time, 'year=%Y/month=%m/day=%d') AS day_folder,
       len(elements)::INT AS asset_count
FROM $checked_responses LEFT JOIN $landed_documents USING (snapshot_id)
