-- Leaves out processed_at, which is the time of the build.
SELECT asset_sk, asset_id, strftime(event_time, '%Y%m%d') AS date_key, price_usd, event_time
FROM $stage_prices JOIN $current_versions USING (asset_id)
QUALIFY event_time = max(event_time) OVER (PARTITION BY asset_id)
