-- The ticks that have an id and a time, with their price key and fixed-point numbers.
SELECT * REPLACE (event_time::TIMESTAMP AS event_time, processed_at::TIMESTAMP AS processed_at,
                  nullif(symbol, '') AS symbol, nullif(name, '') AS name,
                  nullif(explorer, '') AS explorer),
       upper(md5(lower(asset_id) || strftime(event_time::TIMESTAMP, '%Y%m%d%H%M%S'))) AS price_sk,
       CASE WHEN abs(price_usd) < 5e-9 THEN 0
            ELSE TRY_CAST(price_usd::VARCHAR AS DECIMAL(18, 8)) END AS fixed_price,
       CASE WHEN abs(volume_usd_24h) < 5e-9 THEN 0
            ELSE TRY_CAST(volume_usd_24h::VARCHAR AS DECIMAL(24, 8)) END AS fixed_volume
FROM ticks
WHERE event_time IS NOT NULL AND asset_id <> ''
