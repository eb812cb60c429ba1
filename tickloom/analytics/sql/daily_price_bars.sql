WITH bars AS (
    SELECT asset_id, event_time::DATE AS event_date,
           first(price_usd ORDER BY event_time) AS open_usd,
           max(price_usd) AS high_usd, min(price_usd) AS low_usd,
           last(price_usd ORDER BY event_time) AS close_usd,
           last(volume_usd_24h ORDER BY event_time) AS volume_usd_24h, count(*) AS tick_count
    FROM $stage_prices
    WHERE price_usd > 0
    GROUP BY ALL
)
SELECT b.*, 100 * (b.close_usd - p.close_usd)::DOUBLE / p.close_usd AS return_pct
FROM bars b LEFT JOIN bars p ON b.asset_id = p.asset_id AND b.event_date = p.event_date + 1
