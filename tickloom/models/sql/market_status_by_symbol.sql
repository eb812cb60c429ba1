WITH listed AS (SELECT DISTINCT coalesce(symbol, '') AS group_key FROM asset_history),
grouped_facts AS (
    SELECT coalesce(symbol, '') AS group_key, f.*
    FROM $intraday_fact f JOIN asset_history USING (asset_sk)
    WHERE event_time <= '2026-01-08 00:00:00'
)
SELECT group_key AS symbol, * EXCLUDE (group_key) FROM $group_status
