SELECT *,
       CASE WHEN sum(gain) OVER w > 0 AND sum(loss) OVER w > 0
            THEN 100 * (sum(gain) OVER w)::DOUBLE / sum(gain + loss) OVER w
            ELSE 50 END AS rsi_24h
FROM (
    SELECT price_sk, asset_id, event_time,
           greatest(price_usd - last_price_usd_6h, 0)::DECIMAL(19, 8) AS gain,
           greatest(last_price_usd_6h - price_usd, 0)::DECIMAL(19, 8) AS loss
    FROM $six_hour_bases
)
WINDOW w AS (PARTITION BY asset_id ORDER BY event_time
             RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
