SELECT hour_start, count(*) AS asset_count,
       count(*) FILTER (signal = 'TAKE_PROFIT') AS take_profit,
       count(*) FILTER (signal = 'STATISTICAL_FLOOR') AS statistical_floor,
       count(*) FILTER (signal = 'CONFIRMED_BUY') AS confirmed_buy,
       count(*) FILTER (signal = 'SELL') AS sell,
       count(*) FILTER (signal = 'OVERBOUGHT') AS overbought,
       count(*) FILTER (signal = 'OVERSOLD') AS oversold,
       count(*) FILTER (signal = 'NEUTRAL') AS neutral,
       count(*) FILTER (z_score_24h > 0) AS above_average, avg(rsi_24h) AS avg_rsi
FROM (
    SELECT *, date_trunc('hour', event_time) AS hour_start
    FROM $tick_signals
    QUALIFY event_time = max(event_time) OVER (PARTITION BY asset_id, hour_start)
)
GROUP BY ALL
