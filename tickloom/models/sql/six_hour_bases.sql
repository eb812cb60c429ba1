-- Each staged price with the price and volume of the latest row about six hours earlier.
SELECT *, last_value(price_usd) OVER w AS last_price_usd_6h,
       last_value(volume_usd_24h) OVER w AS last_volume_usd_6h
FROM $stage_prices
WINDOW w AS (PARTITION BY asset_id ORDER BY event_time
             RANGE BETWEEN INTERVAL 390 MINUTES PRECEDING AND INTERVAL 330 MINUTES PRECEDING)
