WITH traced AS (
    SELECT p.*, s.signal, s.event_time AS newest_time,
           p.event_time >= s.event_time - INTERVAL 24 HOURS AS in_window,
           max(p.event_time) OVER (
               PARTITION BY asset_id ORDER BY p.event_time
               RANGE BETWEEN INTERVAL 390 MINUTES PRECEDING AND INTERVAL 330 MINUTES PRECEDING
           ) AS base_time
    FROM $stage_prices p JOIN $market_status s USING (asset_id)
), competitors AS (
    SELECT *, count(*) OVER (PARTITION BY price_sk) AS competing_ticks FROM $keyed_ticks
)
SELECT price_sk, asset_id, signal,
       CASE WHEN event_time = newest_time THEN 'newest' WHEN in_window THEN 'window' ELSE 'base' END
           AS role,
       event_time, t.price_usd, snapshot_id, processed_at, competing_ticks
FROM traced t JOIN competitors USING (price_sk, asset_id, event_time)
WHERE (in_window OR EXISTS (
          FROM traced w WHERE w.in_window AND w.asset_id = t.asset_id AND w.base_time = t.event_time))
  AND fixed_price IS NOT DISTINCT FROM t.price_usd
  AND fixed_volume IS NOT DISTINCT FROM t.volume_usd_24h
QUALIFY 1 = row_number() OVER (PARTITION BY price_sk ORDER BY processed_at, snapshot_id)
