-- Each asset of a warehouse that was built from ticks alone, with its totals and its signal.
WITH asset_history AS (
    SELECT *, asset_id AS asset_sk, updated_at AS valid_from, NULL::TIMESTAMP AS valid_to
    FROM $latest_metadata
), totals AS (
    SELECT asset_id, symbol, name, count(fact_sk) AS fact_rows,
           count(target_direction_next_6h) AS labelled_rows, avg(rsi_24h) AS avg_rsi
    FROM asset_history LEFT JOIN $intraday_fact USING (asset_sk)
    GROUP BY ALL
)
SELECT * FROM totals JOIN $market_status USING (asset_id)
