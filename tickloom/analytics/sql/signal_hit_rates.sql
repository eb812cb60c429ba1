WITH outcomes AS (
    SELECT *, CASE WHEN price_usd > 0 THEN 100 * (target - price_usd)::DOUBLE / price_usd END AS pct
    FROM (SELECT signal, price_usd, unnest([6, 24]) AS horizon_hours,
                 unnest([target_price_next_6h, target_price_next_24h]) AS target
          FROM $labelled_signals)
)
SELECT signal, horizon_hours, count(*) AS signal_rows, count(pct) AS scored_rows,
       avg((pct > 0)::INT) AS up_share, avg((pct < 0)::INT) AS down_share,
       avg(pct) AS mean_return_pct, median(pct) AS median_return_pct
FROM outcomes
GROUP BY ALL
