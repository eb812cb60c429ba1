WITH listed AS (SELECT asset_id AS group_key FROM $current_versions),
grouped_facts AS (
    SELECT asset_id AS group_key, f.* FROM $intraday_fact f JOIN asset_history USING (asset_sk)
)
SELECT group_key AS asset_id, * EXCLUDE (group_key, rows_averaged) FROM $group_status
