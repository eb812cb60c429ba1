SELECT fact_sk, asset_id, symbol, name, (valid_to IS NULL)::INT AS is_current, full_date,
       month_name, week_of_year, is_weekend, event_time, price_usd, z_score_24h, rsi_24h
FROM $intraday_fact
JOIN $snapshot_asset_history USING (asset_sk)
JOIN $calendar_dimension USING (date_key)
