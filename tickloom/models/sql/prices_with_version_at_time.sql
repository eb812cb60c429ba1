SELECT price_sk, p.asset_id, event_time, price_usd, asset_sk, symbol, name,
       count(asset_sk) OVER (PARTITION BY price_sk) AS matching_versions
FROM $stage_prices p
LEFT JOIN $asset_dimension h
    ON p.asset_id = h.asset_id AND valid_from <= event_time
       AND coalesce(valid_to, 'infinity') > event_time
QUALIFY 1 = row_number() OVER (PARTITION BY price_sk ORDER BY valid_from DESC, asset_sk DESC)
