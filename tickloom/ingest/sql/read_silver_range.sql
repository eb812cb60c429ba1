SELECT snapshot_id, asset_id, symbol, price_usd, volume_usd_24h,
       event_time::TIMESTAMP AS event_time, processed_at::TIMESTAMP AS processed_at,
       strftime(event_time, '%Y') AS year, strftime(event_time, '%m') AS month,
       strftime(event_time, '%d') AS day
FROM ticks
WHERE event_time >= '2025-12-30 12:00:00' AND event_time < '2026-01-05 12:00:00'
