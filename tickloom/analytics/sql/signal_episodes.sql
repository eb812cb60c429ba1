WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY asset_id, signal ORDER BY event_time) AS island
    FROM $tick_signals
), episodes AS (
    SELECT asset_id, min(event_time) AS start_time, max(event_time) AS end_time, signal,
           count(*) AS tick_count, first(price_usd ORDER BY event_time) AS start_price_usd,
           last(price_usd ORDER BY event_time) AS end_price_usd
    FROM numbered
    GROUP BY asset_id, signal, island
)
SELECT *, lead(signal) OVER (PARTITION BY asset_id ORDER BY start_time) AS next_signal FROM episodes
