SELECT asset_id, asset_sk
FROM asset_history
WHERE valid_to IS NULL AND asset_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY asset_id ORDER BY valid_from DESC, asset_sk DESC)
