SELECT date_trunc('hour', event_time::TIMESTAMP) AS hour_start, count(*) AS row_count,
       count(*) FILTER (coalesce(asset_id, '') = '') AS missing_ids,
       count(*) FILTER (coalesce(symbol, '') = '') AS missing_symbols,
       count(*) FILTER (price_usd IS NULL) AS missing_prices,
       if(missing_ids + missing_symbols + missing_prices = 0, 'pass', 'fail') AS status
FROM ticks
WHERE processed_at <= event_time + INTERVAL 72 HOURS
GROUP BY hour_start
