-- The true counts that approx_active_assets estimates.
WITH days AS (SELECT *, event_time::DATE AS event_date FROM $keyed_ticks)
SELECT event_date, count(*) AS row_count, count(DISTINCT lower(asset_id)) AS assets_day,
       count(DISTINCT price_sk) AS price_keys_day,
       (SELECT count(DISTINCT lower(w.asset_id))
        FROM days w
        WHERE w.event_date BETWEEN d.event_date - 6 AND d.event_date) AS assets_7d
FROM days d
GROUP BY event_date
