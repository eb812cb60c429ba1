SELECT asset_id, date_trunc('hour', event_time) AS hour_start,
       last(price_usd ORDER BY event_time) AS close_usd
FROM $stage_prices
WHERE price_usd > 0
GROUP BY ALL
