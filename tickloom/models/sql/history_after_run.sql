-- The history after a run at the run_time in the one-row table run.
WITH latest AS (FROM $latest_metadata),
stored AS (
    SELECT h.*,
           h.valid_to IS NULL AND l.asset_id IS NOT NULL
               AND (nullif(h.symbol, '') IS DISTINCT FROM l.symbol
                    OR nullif(h.name, '') IS DISTINCT FROM l.name
                    OR nullif(h.explorer, '') IS DISTINCT FROM l.explorer) AS closes
    FROM asset_history h LEFT JOIN latest l ON h.asset_id = l.asset_id
)
SELECT asset_sk, asset_id, symbol, name, explorer, updated_at::TIMESTAMP AS updated_at,
       valid_from::TIMESTAMP AS valid_from,
       if(closes, run_time, valid_to::TIMESTAMP) AS valid_to,
       if(closes, 'closed', 'kept') AS action
FROM stored, run
UNION ALL
SELECT upper(md5(asset_id || strftime(run_time, '|%Y%m%d%H%M%S'))), asset_id, symbol, name,
       explorer, updated_at, run_time, NULL, 'opened'
FROM latest ANTI JOIN (FROM stored WHERE valid_to IS NULL AND NOT closes) USING (asset_id), run
