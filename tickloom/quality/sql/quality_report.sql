WITH latest AS (FROM $latest_prices_fact),
results (table_name, column_name, check_name, rows_checked, failures) AS (
    SELECT 'ticks', 'asset_id', 'not_null', count(*), count(*) - count(nullif(asset_id, ''))
    FROM ticks
    UNION ALL
    SELECT 'ticks', 'symbol', 'not_null', count(*), count(*) - count(nullif(symbol, '')) FROM ticks
    UNION ALL
    SELECT 'ticks', 'price_usd', 'not_null', count(*), count(*) - count(price_usd) FROM ticks
    UNION ALL
    SELECT 'latest_prices', unnest(['asset_id', 'date_key', 'price_usd', 'processed_at']),
           'not_null', count(*),
           count(*) - unnest([count(asset_id), count(date_key), count(price_usd), count(*)])
    FROM latest
    UNION ALL
    SELECT 'latest_prices', 'asset_id', 'relationships', count(*),
           (SELECT count(*) FROM latest ANTI JOIN asset_history USING (asset_id))
    FROM latest
    UNION ALL
    SELECT 'latest_prices', 'date_key', 'relationships', count(*),
           (SELECT count(*) FROM latest ANTI JOIN $calendar_dimension USING (date_key))
    FROM latest
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
