WITH limits AS (
    SELECT side, way, (50 + way * distance)::INT AS rsi_limit, (way * z)::DECIMAL(2, 1) AS z_limit
    FROM (VALUES ('peak', 1), ('floor', -1)) sides (side, way),
         unnest([10, 15, 20, 25, 30]) distances (distance),
         unnest([1.5, 2.0, 2.5, 3.0]) scores (z)
)
SELECT side, rsi_limit, z_limit, count(asset_id) AS fired_rows,
       count(DISTINCT asset_id) AS asset_count,
       count(*) FILTER (sign(price_usd - target_price_next_6h) = way) AS hit_rows,
       hit_rows / nullif(fired_rows, 0) AS hit_rate
FROM limits
LEFT JOIN (FROM $labelled_signals WHERE price_usd IS NOT NULL AND target_price_next_6h IS NOT NULL)
    ON way * round(rsi_24h, 12) >= way * rsi_limit AND way * round(z_score_24h, 12) >= way * z_limit
GROUP BY side, rsi_limit, z_limit
