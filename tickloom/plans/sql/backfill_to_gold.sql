WITH asset_history AS (FROM $snapshot_asset_history)
SELECT * FROM (
    WITH ticks AS (
        SELECT * REPLACE (event_time::TIMESTAMP AS event_time, processed_at::TIMESTAMP AS processed_at)
        FROM ticks ANTI JOIN raw_envelopes USING (snapshot_id)
        UNION ALL BY NAME
        SELECT *, TIMESTAMP '2026-01-12 02:00:00' AS processed_at FROM $flatten_envelopes
    ),
    run AS (SELECT TIMESTAMP '2026-01-12 03:00:00' AS run_time),
    asset_history AS (FROM $history_after_run)
    SELECT fact_sk, asset_id, symbol AS current_symbol, event_time::DATE AS full_date,
           f.* EXCLUDE (fact_sk, asset_sk, date_key, hour_of_day, day_of_week),
           event_time = max(event_time) OVER (PARTITION BY asset_id) AS is_latest
    FROM $intraday_fact f JOIN asset_history USING (asset_sk)
)
