WITH measured AS (
    SELECT price_sk, asset_id, event_time, price_usd, ma_24h_usd, z_score_24h, rsi_24h,
           CASE WHEN price_usd IS NULL THEN -ma_24h_usd ELSE z_score_24h END AS trend
    FROM $rolling_stats_24h JOIN $relative_strength_24h USING (price_sk, asset_id, event_time)
)
SELECT * FROM $classified
