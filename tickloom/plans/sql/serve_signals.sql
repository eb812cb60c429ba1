WITH asset_history AS (FROM $snapshot_asset_history)
SELECT asset_id, asset_sk, symbol, name, s.* EXCLUDE (asset_id)
FROM $current_versions
JOIN asset_history USING (asset_id, asset_sk)
JOIN $market_status s USING (asset_id)
