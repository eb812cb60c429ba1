WITH ticks AS (FROM $all_ticks),
asset_history AS (
    SELECT *, upper(md5(asset_id || '|20260114010000')) AS asset_sk, updated_at AS valid_from,
           NULL::TIMESTAMP AS valid_to
    FROM $latest_metadata
), totals AS (
    SELECT asset_id, asset_sk, symbol, name, count(fact_sk) AS fact_rows,
           min(event_time) AS first_event_time, avg(rsi_24h) AS avg_rsi
    FROM asset_history LEFT JOIN $intraday_fact USING (asset_sk)
    GROUP BY ALL
)
SELECT asset_id, asset_sk, symbol, name, source_rows, fact_rows, first_event_time, avg_rsi,
       event_time AS latest_event_time, price_usd AS latest_price_usd
FROM totals
JOIN (SELECT asset_id, count(*) AS source_rows FROM ticks GROUP BY ALL) USING (asset_id)
LEFT JOIN $latest_prices_fact USING (asset_id, asset_sk)
