WITH asset_history AS (FROM $snapshot_asset_history),
stored_facts AS (FROM $intraday_fact)
SELECT * FROM (
    WITH ticks AS (FROM $all_ticks),
    run AS (SELECT TIMESTAMP '2026-01-14 01:00:00' AS run_time),
    asset_history AS (FROM $history_after_run),
    full_facts AS (FROM $intraday_fact)
    SELECT asset_sk, h.asset_id, valid_from, valid_to, coalesce(n, 0) AS intraday_rows,
           event_time AS latest_event_time, price_usd AS latest_price_usd
    FROM asset_history h
    LEFT JOIN (SELECT asset_sk, count(*) AS n FROM $refreshed_facts GROUP BY ALL) USING (asset_sk)
    LEFT JOIN $latest_prices_fact USING (asset_sk)
)
