SELECT price_sk, asset_id, event_time, last_price_usd_6h, last_volume_usd_6h,
       CASE WHEN last_price_usd_6h > 0
            THEN 100 * (price_usd - last_price_usd_6h)::DOUBLE / last_price_usd_6h
            ELSE 0 END AS pct_change_since_last,
       CASE WHEN last_volume_usd_6h > 0
            THEN 100 * (volume_usd_24h - last_volume_usd_6h)::DOUBLE / last_volume_usd_6h
            ELSE 0 END AS volume_pct_change
FROM $six_hour_bases
