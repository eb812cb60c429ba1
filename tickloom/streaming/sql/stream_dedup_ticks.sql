-- Leaves out the columns that may come from any of a key's first ticks.
SELECT DISTINCT price_sk, lower(asset_id) AS asset_key,
       date_trunc('second', event_time) AS event_second
FROM $punctual_ticks
