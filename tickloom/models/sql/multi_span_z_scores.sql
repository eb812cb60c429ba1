WITH spans AS (SELECT unnest([6, 72, 168]) AS span_hours)
SELECT price_sk, asset_id, event_time,
       max(mean) FILTER (span_hours = 6) AS ma_6h_usd,
       max(z_score) FILTER (span_hours = 6) AS z_score_6h,
       max(mean) FILTER (span_hours = 72) AS ma_72h_usd,
       max(z_score) FILTER (span_hours = 72) AS z_score_72h,
       max(mean) FILTER (span_hours = 168) AS ma_168h_usd,
       max(z_score) FILTER (span_hours = 168) AS z_score_168h
FROM $rolling_stats
GROUP BY ALL
