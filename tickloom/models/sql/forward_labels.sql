SELECT price_sk, asset_id, event_time, price_usd,
       first_value(price_usd) OVER (
           PARTITION BY asset_id ORDER BY event_time
           RANGE BETWEEN INTERVAL 330 MINUTES FOLLOWING AND INTERVAL 390 MINUTES FOLLOWING
       ) AS target_price_next_6h,
       first_value(price_usd) OVER (
           PARTITION BY asset_id ORDER BY event_time
           RANGE BETWEEN INTERVAL 1410 MINUTES FOLLOWING AND INTERVAL 1470 MINUTES FOLLOWING
       ) AS target_price_next_24h,
       CASE WHEN target_price_next_6h IS NULL THEN NULL
            WHEN target_price_next_6h > price_usd THEN 1 ELSE 0 END AS target_direction_next_6h
FROM $stage_prices
