WITH closes AS (
    SELECT *, (close_usd::DECIMAL(38, 8) * 100000000)::BIGINT AS units FROM $hourly_closes
), moves AS (
    SELECT c.asset_id, (c.units - p.units) / p.units AS own,
           median(own) OVER (PARTITION BY c.hour_start) AS market
    FROM closes c
    JOIN closes p ON c.asset_id = p.asset_id AND c.hour_start = p.hour_start + INTERVAL 1 HOUR
)
SELECT asset_id, count(*) AS hour_count,
       CASE WHEN count(DISTINCT market) > 1 THEN covar_pop(own, market) / var_pop(market) END
           AS beta,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT own) > 1 THEN corr(own, market) END
           AS correlation
FROM moves
GROUP BY ALL
