SELECT snapshot_id, t.asset_id, t.event_time, t.price_usd, change_percent_24h,
       b.price_usd AS base_price_usd,
       100 * (t.price_usd - b.price_usd) / b.price_usd AS observed_change
FROM $keyed_ticks t
ASOF JOIN $stage_prices b
    ON t.asset_id = b.asset_id AND t.event_time - INTERVAL 1410 MINUTES >= b.event_time
WHERE b.event_time >= t.event_time - INTERVAL 1470 MINUTES AND b.price_usd > 0
  AND isfinite(t.price_usd) AND isfinite(change_percent_24h)
  AND abs(observed_change - change_percent_24h) > 5
