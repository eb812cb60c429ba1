SELECT snapshot_id, coalesce(strftime(event_time, '%Y%m%d'), 'unknown') AS date_key, origin,
       count(*) AS row_count, count(price_usd) AS priced_rows
FROM (
    SELECT snapshot_id, event_time, price_usd, 'backfill' AS origin FROM $flatten_envelopes
    UNION ALL
    SELECT snapshot_id, event_time::TIMESTAMP, price_usd, 'stored'
    FROM ticks ANTI JOIN raw_envelopes USING (snapshot_id)
)
GROUP BY ALL
