WITH ticks AS (
    SELECT * REPLACE (lower(asset_id) AS asset_id)
    FROM ticks
    WHERE event_time IS NOT NULL AND asset_id <> ''
    QUALIFY coalesce(date_trunc('second', event_time) > max(event_time) OVER (
        PARTITION BY lower(asset_id) ORDER BY epoch_us(processed_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT asset_id, event_time, signal,
       lag(signal) OVER (PARTITION BY asset_id ORDER BY event_time) AS previous_signal,
       price_usd, z_score_24h, rsi_24h
FROM $tick_signals
QUALIFY signal IN ('CONFIRMED_BUY', 'SELL', 'TAKE_PROFIT', 'STATISTICAL_FLOOR')
    AND signal IS DISTINCT FROM previous_signal
