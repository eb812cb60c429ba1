WITH asset_history AS (FROM $snapshot_asset_history)
SELECT table_name, strftime(moment, '%Y%m%d') AS date_key, count(*) AS row_count,
       count(DISTINCT asset_sk) AS version_count, sum(price_usd) AS price_sum
FROM (
    SELECT 'intraday' AS table_name, event_time AS moment, asset_sk, price_usd FROM $intraday_fact
    UNION ALL SELECT 'prices', event_time, NULL, price_usd FROM $stage_prices
    UNION ALL SELECT 'assets', valid_from, asset_sk, NULL FROM $asset_dimension
    UNION ALL SELECT 'calendar', full_date, NULL, NULL FROM $calendar_dimension
    UNION ALL SELECT 'latest_prices', event_time, asset_sk, price_usd FROM $latest_prices_fact
)
GROUP BY ALL
