-- The signal of each group_key in the table listed, from its rows in the table grouped_facts.
WITH newest AS (
    FROM grouped_facts QUALIFY event_time = max(event_time) OVER (PARTITION BY group_key)
), measured AS (
    SELECT group_key, count(event_time) AS rows_averaged, max(event_time) AS event_time,
           avg(price_usd)::DOUBLE AS price_usd, avg(ma_24h_usd) AS ma_24h_usd,
           avg(z_score_24h) AS z_score_24h, avg(rsi_24h) AS rsi_24h,
           CASE WHEN count(*) = 1 AND count(price_usd) = 1 THEN min(z_score_24h)
                WHEN abs(avg(price_usd) - avg(ma_24h_usd)) <= 3e-15 * avg(abs(ma_24h_usd)) THEN 0
                ELSE coalesce(avg(price_usd), 0) - coalesce(avg(ma_24h_usd), 0) END AS trend
    FROM listed LEFT JOIN newest USING (group_key)
    GROUP BY group_key
)
SELECT * FROM $classified
