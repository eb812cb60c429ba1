SELECT asset_id, strftime(event_time, '%Y%m%d') AS date_key, fixed_price AS price_usd,
       fixed_volume AS volume_usd_24h, event_time
FROM $keyed_ticks
QUALIFY 1 = row_number() OVER (
    PARTITION BY asset_id
    ORDER BY event_time DESC, fixed_price DESC NULLS LAST, fixed_volume DESC NULLS LAST)
