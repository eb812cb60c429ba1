SELECT processed_at::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay > 3600) AS over_1h_rows,
       count(*) FILTER (delay > 72 * 3600) AS over_72h_rows,
       median(delay) AS median_lag_seconds, max(delay) AS max_lag_seconds
FROM (SELECT *, (epoch_us(processed_at) - epoch_us(event_time)) / 1e6 AS delay FROM $all_ticks)
WHERE event_time IS NOT NULL
GROUP BY ALL
