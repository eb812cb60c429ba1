WITH spans AS (SELECT 24 AS span_hours)
SELECT price_sk, asset_id, event_time, price_usd, price_count, mean AS ma_24h_usd,
       deviation AS stddev_24h_usd, z_score AS z_score_24h
FROM $rolling_stats
