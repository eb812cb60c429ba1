SELECT day_of_week, hour_of_day, count(*) AS row_count, count(DISTINCT asset_sk) AS asset_count,
       avg(target_direction_next_6h) AS up_share,
       median(100 * (target_price_next_6h - price_usd)::DOUBLE / price_usd) AS median_return_pct
FROM $intraday_fact
WHERE price_usd > 0 AND target_price_next_6h IS NOT NULL
GROUP BY ALL
