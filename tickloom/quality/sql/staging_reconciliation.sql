WITH days AS (
    SELECT coalesce(strftime(event_time, '%Y%m%d'), 'unknown') AS date_key, count(*) AS rows_in,
           count(*) FILTER (event_time IS NULL OR coalesce(asset_id, '') = '') AS unkeyed_rows
    FROM ticks
    GROUP BY ALL
), price_keys AS (
    SELECT strftime(event_time, '%Y%m%d') AS date_key, price_sk,
           count(DISTINCT fixed_price) AS prices,
           count(price_usd) FILTER (fixed_price IS NULL) AS unfit
    FROM $keyed_ticks
    GROUP BY ALL
)
SELECT date_key, rows_in, unkeyed_rows, rows_in - unkeyed_rows - count(price_sk) AS duplicate_rows,
       count(price_sk) AS staged_rows, count(*) FILTER (prices > 1) AS conflicting_keys,
       coalesce(sum(unfit), 0)::BIGINT AS unfit_prices
FROM days LEFT JOIN price_keys USING (date_key)
GROUP BY date_key, rows_in, unkeyed_rows
