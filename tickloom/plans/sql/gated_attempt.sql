-- The report of one build behind the source checks.
WITH asset_history AS (FROM $snapshot_asset_history),
source AS (
    SELECT count(*) FILTER (coalesce(asset_id, '') = '' OR coalesce(symbol, '') = ''
                            OR price_usd IS NULL) AS bad
    FROM ticks
), outcomes AS (
    SELECT 'prices' AS node, 'built' AS status, count(*) AS row_count FROM $stage_prices
    UNION ALL SELECT 'assets', 'built', count(*) FROM asset_history
    UNION ALL SELECT 'calendar', 'built', count(*) FROM $calendar_dimension
    UNION ALL SELECT 'latest_prices', 'built', count(*) FROM $latest_prices_fact
    UNION ALL SELECT 'intraday', 'built', count(*) FROM $intraday_fact
    UNION ALL
    SELECT 'mart_checks', if(sum(failures) = 0, 'passed', 'failed'), sum(failures)::BIGINT
    FROM $quality_report
    WHERE table_name = 'latest_prices'
)
SELECT node, if(bad = 0, status, 'skipped') AS status, if(bad = 0, row_count, NULL) AS row_count
FROM outcomes, source
UNION ALL
SELECT 'source_checks', if(bad = 0, 'passed', 'failed'), bad FROM source
