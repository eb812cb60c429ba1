SELECT asset_id, event_time, lag(event_time) OVER w AS previous_time,
       if(z_score_24h > 0, 'up', 'down') AS direction, price_usd, ma_24h_usd, rsi_24h,
       if(z_score_24h > 0, round(rsi_24h, 12) <= 35, round(rsi_24h, 12) >= 65) AS confirmed
FROM $tick_signals
WHERE price_usd IS NOT NULL AND z_score_24h <> 0
WINDOW w AS (PARTITION BY asset_id ORDER BY event_time)
QUALIFY sign(z_score_24h) <> lag(sign(z_score_24h)) OVER w
