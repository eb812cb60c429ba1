SELECT price_sk AS fact_sk, asset_sk, strftime(s.event_time, '%Y%m%d') AS date_key, s.event_time,
       s.price_usd, ma_24h_usd, z_score_24h, rsi_24h, pct_change_since_last, volume_pct_change,
       target_price_next_24h, target_price_next_6h, target_direction_next_6h,
       hour(s.event_time)::INT AS hour_of_day,
       (dayofweek(s.event_time) + 1)::VARCHAR AS day_of_week
FROM $tick_signals s
JOIN $current_versions USING (asset_id)
JOIN $momentum_6h USING (price_sk)
JOIN $forward_labels USING (price_sk)
