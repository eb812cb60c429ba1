SELECT asset_sk, asset_id, symbol, name, explorer, valid_from::TIMESTAMP AS valid_from,
       valid_to::TIMESTAMP AS valid_to, (valid_to IS NULL)::INT AS is_current
FROM asset_history
